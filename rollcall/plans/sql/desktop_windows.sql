-- Each day with the desktop client-days of the 28 days that end there.
-- uses: desktop_days, desktop_calendar
SELECT *, submission_date - day AS age,
    CAST('0x' || md5(client_id)[:8] AS BIGINT) % 20 AS id_bucket
FROM desktop_calendar JOIN desktop_days ON day BETWEEN submission_date - 27 AND submission_date
