-- The events of the live logs and of the export that show a user being active.
-- uses: account_events
SELECT *
FROM (
    SELECT 'live' AS origin, log_timestamp AS event_time, * FROM account_events
    UNION ALL BY NAME
    SELECT 'export' AS origin, event_date AS day, event_time, user_id, event_type, country,
        coalesce(country IN ('United States', 'France', 'Germany', 'United Kingdom', 'Canada'),
            false) AS tier1
    FROM account_export_events
)
WHERE user_id IS NOT NULL AND event_type IS NOT NULL
    AND event_type NOT IN (SELECT event_type FROM passive_event_types)
