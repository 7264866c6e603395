WITH counts AS (
    SELECT source_table, day, count(*) AS n
    FROM (
        SELECT 'core_pings' AS source_table, submission_date_s3 AS day FROM core_pings
        UNION ALL SELECT 'desktop_daily', submission_date_s3 FROM desktop_daily
        UNION ALL SELECT 'account_auth_events', log_timestamp::DATE FROM account_auth_events
        UNION ALL SELECT 'account_content_events', log_timestamp::DATE FROM account_content_events
        UNION ALL SELECT 'account_bounce_events', log_timestamp::DATE FROM account_bounce_events
    )
    GROUP BY ALL
), wanted AS (
    SELECT source_table, DATE '2019-02-01' + CAST(i AS INTEGER) AS submission_date,
        submission_date - back AS day
    FROM range(89) days(i), unnest([0, 7, 14, 21]) weeks(back),
        unnest(['core_pings', 'desktop_daily', 'account_auth_events', 'account_content_events',
            'account_bounce_events']) sources(source_table)
)
SELECT source_table, submission_date,
    max(coalesce(n, 0)) FILTER (day = submission_date) AS row_count,
    quantile_disc(coalesce(n, 0), 0.5) FILTER (day < submission_date) AS baseline,
    CASE WHEN row_count = 0 THEN 'missing' WHEN baseline = 0 THEN 'no_baseline'
        WHEN 4 * row_count < 3 * baseline THEN 'low' WHEN 4 * row_count > 5 * baseline THEN 'high'
        ELSE 'ok' END AS status
FROM wanted LEFT JOIN counts USING (source_table, day)
GROUP BY 1, 2
