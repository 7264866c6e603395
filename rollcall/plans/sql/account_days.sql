-- One row per source of account events, active user and day.
-- uses: active_events
SELECT origin, day, user_id, count(*) AS events,
    mode(country ORDER BY event_time NULLS FIRST, country) AS country,
    bool_or(tier1) AS seen_in_tier1_country
FROM active_events
GROUP BY origin, day, user_id
