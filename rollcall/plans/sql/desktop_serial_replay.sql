-- A row without a client keeps the days going when the state is empty.
-- uses: desktop_days
WITH RECURSIVE states AS (
    FROM (
        SELECT submission_date, client_id, days_since_seen AS age,
            days_since_visited_5_uri AS visited_age, true AS only_inherited
        FROM desktop_state WHERE submission_date = DATE '2019-01-31'
        UNION ALL SELECT DATE '2019-01-31', NULL, NULL, NULL, false
    )
    UNION ALL
    SELECT (SELECT max(submission_date) + 1 FROM states), client_id,
        CASE WHEN day IS NULL THEN age + 1 ELSE 0 END,
        CASE WHEN visited THEN 0 WHEN visited_age < 27 THEN visited_age + 1 END,
        only_inherited AND day IS NULL
    FROM (FROM states WHERE age < 27 OR client_id IS NULL)
    FULL JOIN (FROM desktop_days WHERE day - 1 IN (SELECT submission_date FROM states))
        USING (client_id)
    WHERE (SELECT max(submission_date) FROM states) < DATE '2019-04-30'
)
SELECT submission_date,
    count(age) AS mau, count(*) FILTER (age < 7) AS wau, count(*) FILTER (age < 1) AS dau,
    count(visited_age) AS visited_5_uri_mau, count(*) FILTER (only_inherited) AS inherited
FROM states
WHERE submission_date >= DATE '2019-02-01'
GROUP BY ALL
