-- uses: mobile_pings
SELECT submission_date, chunk_start, count(age) AS state_rows,
    count(*) FILTER (age = 0) AS seen_today, CAST(coalesce(sum(age), 0) AS BIGINT) AS inactive_days
FROM (
    SELECT submission_date, chunk_start, client_id, min(submission_date - day) AS age
    FROM (
        SELECT DATE '2019-02-01' + CAST(n AS INTEGER) AS submission_date,
            DATE '2019-02-01' + CAST(n // 28 * 28 AS INTEGER) AS chunk_start
        FROM range(89) days(n)
    )
    LEFT JOIN mobile_pings ON day BETWEEN submission_date - 27 AND submission_date
    GROUP BY ALL
)
GROUP BY ALL
