-- uses: mobile_clients_daily, mobile_products
SELECT submission_date, product, count(*) AS dau,
    CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(durations) AS BIGINT) AS durations,
    list(durations ORDER BY durations)[(count(*) + 1) // 2] AS median_durations,
    list(durations ORDER BY durations)[(95 * count(*) + 99) // 100] AS p95_durations
FROM mobile_clients_daily JOIN mobile_products USING (app_name, os)
GROUP BY submission_date, product
