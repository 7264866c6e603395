-- uses: active_events
WITH entries AS (
    SELECT DISTINCT log_name, entry_id, user_id, event_time FROM active_events WHERE origin = 'live'
), starts AS (
    SELECT user_id, event_time AS session_start
    FROM entries
    QUALIFY coalesce(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
        < event_time - INTERVAL 30 MINUTE, true)
)
SELECT e.user_id, session_start, max(event_time) AS session_end, count(*) AS events
FROM entries e ASOF JOIN starts s ON s.user_id = e.user_id AND event_time >= session_start
GROUP BY ALL
