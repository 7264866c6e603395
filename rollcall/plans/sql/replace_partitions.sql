SELECT DISTINCT submission_date_s3, client_id, active_hours_sum, attribution.*,
    * EXCLUDE (submission_date_s3, client_id, active_hours_sum, attribution)
FROM (
    SELECT *, false AS restated FROM desktop_daily
    WHERE submission_date_s3 NOT IN (SELECT submission_date_s3 FROM desktop_restated)
    UNION ALL
    SELECT *, true FROM desktop_restated
)
