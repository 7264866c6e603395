-- The first row of each desktop client that has 28 days of data before it.
-- uses: desktop_days
SELECT *, (SELECT max(submission_date_s3) FROM desktop_daily) AS last_day
FROM desktop_days
QUALIFY day = min(day) OVER (PARTITION BY client_id)
    AND day >= (SELECT min(submission_date_s3) + 28 FROM desktop_daily)
