-- Every day from the first desktop day to the last.
SELECT CAST(unnest(generate_series(min(submission_date_s3), max(submission_date_s3), INTERVAL 1 DAY))
    AS DATE) AS submission_date
FROM desktop_daily
