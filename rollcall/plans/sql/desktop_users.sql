-- Each day's monthly desktop users, with their latest row.
-- uses: desktop_windows
SELECT *, min(age) FILTER (visited) OVER client AS visited_age
FROM desktop_windows
WINDOW client AS (PARTITION BY submission_date, client_id)
QUALIFY age = min(age) OVER client
