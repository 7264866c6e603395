-- uses: desktop_windows
SELECT submission_date, client_id, CAST(sum(1 << age) AS BIGINT) AS days_seen_bits,
    CAST(coalesce(sum(1 << age) FILTER (visited), 0) AS BIGINT) AS days_visited_5_uri_bits,
    count(*) AS days_active, min(age) AS days_since_seen
FROM desktop_windows
GROUP BY ALL
