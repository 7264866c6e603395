-- uses: account_events
WITH RECURSIVE progress AS (
    SELECT user_id, 1 AS step, min(log_timestamp) AS started, min(log_timestamp) AS reached
    FROM account_events WHERE event_type = 'reg_view' AND user_id IS NOT NULL
    GROUP BY user_id
    UNION ALL
    SELECT user_id, step + 1, started, min(log_timestamp)
    FROM progress JOIN account_events USING (user_id)
    WHERE event_type = ['reg_submit', 'reg_created', 'reg_email_confirmed', 'reg_complete'][step]
        AND log_timestamp BETWEEN reached AND started + INTERVAL 24 HOUR
    GROUP BY user_id, step, started
)
SELECT CAST(started AS DATE) AS start_date,
    count(*) FILTER (step = 1) AS viewed, count(*) FILTER (step = 2) AS submitted,
    count(*) FILTER (step = 3) AS created, count(*) FILTER (step = 4) AS confirmed,
    count(*) FILTER (step = 5) AS completed
FROM progress
GROUP BY ALL
