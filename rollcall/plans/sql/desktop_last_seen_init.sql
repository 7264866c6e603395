-- uses: desktop_days
SELECT DATE '2019-04-30' AS submission_date, day AS last_seen_date, * EXCLUDE (day, visited),
    submission_date - day AS days_since_seen,
    submission_date - max(day) FILTER (visited) OVER client AS days_since_visited_5_uri
FROM desktop_days
WHERE submission_date - day BETWEEN 0 AND 27
WINDOW client AS (PARTITION BY client_id)
QUALIFY day = max(day) OVER client
