-- uses: desktop_days
SELECT DATE '2019-02-01' AS submission_date, * EXCLUDE (day, visited_age),
    arg_max(visited_age, day) OVER client AS days_since_visited_5_uri
FROM (
    SELECT * EXCLUDE (visited), 0 AS days_since_seen, CASE WHEN visited THEN 0 END AS visited_age
    FROM desktop_days
    WHERE day = DATE '2019-02-01'
    UNION ALL BY NAME
    SELECT * EXCLUDE (submission_date, attribution, days_since_seen, days_since_visited_5_uri),
        attribution.*, submission_date AS day, days_since_seen + 1 AS days_since_seen,
        CASE WHEN days_since_visited_5_uri < 27 THEN days_since_visited_5_uri + 1 END AS visited_age
    FROM desktop_state
    WHERE submission_date = DATE '2019-01-31' AND days_since_seen < 27
)
WINDOW client AS (PARTITION BY client_id)
QUALIFY day = max(day) OVER client
