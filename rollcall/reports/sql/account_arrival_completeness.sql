-- uses: active_events
SELECT day AS submission_date, hours_waited, count(DISTINCT user_id) AS dau,
    count(DISTINCT user_id) FILTER (receive_timestamp <= day + 1 + to_hours(hours_waited))
        AS users_found,
    users_found / dau AS completeness
FROM active_events, unnest([0, 1, 6, 24, 72]) waits(hours_waited)
WHERE origin = 'live'
GROUP BY day, hours_waited
