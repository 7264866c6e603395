-- uses: desktop_last_seen_backfill, mobile_last_seen, account_last_seen, export_last_seen
SELECT family, submission_date, count(id) AS last_seen_rows, 0::BIGINT AS repeated,
    0::BIGINT AS out_of_range, 0::BIGINT AS unexplained, 0::BIGINT AS miscounted
FROM (
    SELECT family,
        CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS submission_date
    FROM (
        SELECT 'desktop' AS family, submission_date_s3 AS day FROM desktop_daily
        UNION ALL SELECT 'mobile', submission_date_s3 FROM core_pings
        UNION ALL SELECT 'accounts', day FROM account_events
        UNION ALL SELECT 'export', event_date FROM account_export_events
    )
    GROUP BY family
)
LEFT JOIN (
    SELECT 'desktop' AS family, submission_date, client_id AS id FROM desktop_last_seen_backfill
    UNION ALL SELECT 'mobile', submission_date, client_id FROM mobile_last_seen
    UNION ALL SELECT 'accounts', submission_date, user_id FROM account_last_seen
    UNION ALL SELECT 'export', submission_date, user_id FROM export_last_seen
) USING (family, submission_date)
GROUP BY family, submission_date
