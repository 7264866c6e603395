-- uses: desktop_days, replace_partitions
WITH states AS (
    SELECT version, day + age AS submission_date, client_id,
        arg_min_null(country, age) AS country, CAST(min(age) AS BIGINT) AS seen,
        CAST(min(age) FILTER (visited) AS BIGINT) AS visited
    FROM (
        SELECT *, CAST(unnest(range(28)) AS INTEGER) AS age
        FROM (
            SELECT 'old' AS version, day, client_id, country, visited FROM desktop_days
            UNION ALL
            SELECT 'new', submission_date_s3, client_id, country,
                scalar_parent_browser_engagement_total_uri_count_sum >= 5
            FROM replace_partitions WHERE client_id IS NOT NULL
        )
    )
    WHERE day + age <= (SELECT max(submission_date_s3) FROM replace_partitions)
    GROUP BY 1, 2, 3
)
SELECT submission_date, client_id,
    CASE WHEN o.seen IS NULL THEN 'added' WHEN n.seen IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    o.country AS old_country, n.country AS new_country,
    o.seen AS old_days_since_seen, n.seen AS new_days_since_seen,
    o.visited AS old_days_since_visited_5_uri, n.visited AS new_days_since_visited_5_uri
FROM (FROM states WHERE version = 'old') o
FULL JOIN (FROM states WHERE version = 'new') n USING (submission_date, client_id)
WHERE (o.country, o.seen, o.visited) IS DISTINCT FROM (n.country, n.seen, n.visited)
