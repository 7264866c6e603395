-- uses: desktop_days, desktop_calendar
WITH RECURSIVE states AS (
    SELECT unnest(['daily', 'weekly', 'monthly', 'lapsed']) AS state
), client_days AS (
    SELECT state, lead(state) OVER (PARTITION BY client_id ORDER BY submission_date) AS next_state
    FROM (
        SELECT submission_date, client_id, min(submission_date - day) AS age,
            CASE WHEN age = 0 THEN 'daily' WHEN age < 7 THEN 'weekly' WHEN age < 28 THEN 'monthly'
                ELSE 'lapsed' END AS state
        FROM desktop_calendar JOIN desktop_days ON day <= submission_date
        GROUP BY 1, 2
    )
), rates AS (
    SELECT state, target,
        coalesce(avg(CAST(next_state = target AS INTEGER)), CAST(state = target AS INTEGER)) AS rate
    FROM (SELECT a.state, b.state AS target FROM states a, states b)
    LEFT JOIN client_days USING (state)
    GROUP BY 1, 2
), projection AS (
    SELECT 0 AS step, states.state AS activity_state,
        CAST(count(client_days.state) AS DOUBLE) AS expected_clients
    FROM states LEFT JOIN client_days ON client_days.state = states.state AND next_state IS NULL
    GROUP BY states.state
    UNION ALL
    SELECT step + 1, target, sum(expected_clients * rate)
    FROM projection JOIN rates ON state = activity_state
    WHERE step < 90
    GROUP BY step, target
)
SELECT * FROM projection
