-- uses: desktop_last_seen_backfill, mobile_clients_daily, mobile_last_seen
-- uses: account_users_daily, account_last_seen, export_users_daily, export_last_seen
SELECT source, layer, day AS submission_date, count(*) FILTER (due) AS rows_erased,
    count(*) FILTER (NOT due) AS rows_left, rows_erased > 0 AS rewritten
FROM (
    SELECT *, EXISTS (
        FROM deletion_requests
        WHERE requested_at < '2019-05-01' AND family = replace(source, 'export', 'accounts')
            AND id = if(family = 'mobile', lower(subject_id), subject_id)
    ) AS due
    FROM (
        SELECT DISTINCT 'desktop', 'daily', submission_date_s3, client_id FROM desktop_daily
        UNION ALL
        SELECT 'desktop', 'last_seen', submission_date, client_id FROM desktop_last_seen_backfill
        UNION ALL SELECT 'mobile', 'daily', submission_date, client_id FROM mobile_clients_daily
        UNION ALL SELECT 'mobile', 'last_seen', submission_date, client_id FROM mobile_last_seen
        UNION ALL SELECT 'accounts', 'daily', submission_date, user_id FROM account_users_daily
        UNION ALL SELECT 'accounts', 'last_seen', submission_date, user_id FROM account_last_seen
        UNION ALL SELECT 'export', 'daily', submission_date, user_id FROM export_users_daily
        UNION ALL SELECT 'export', 'last_seen', submission_date, user_id FROM export_last_seen
    ) stored_rows(source, layer, day, id)
)
GROUP BY source, layer, day
