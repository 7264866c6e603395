-- uses: desktop_mau_by_dimensions, mobile_mau_by_dimensions, account_mau_raw
WITH buckets AS (
    SELECT family, submission_date, bucket, coalesce(sum(mau) FILTER (id_bucket = bucket), 0) AS n
    FROM range(20) numbers(bucket), (
        SELECT 'desktop' AS family, submission_date, id_bucket, mau FROM desktop_mau_by_dimensions
        UNION ALL SELECT 'mobile', submission_date, id_bucket, mau FROM mobile_mau_by_dimensions
        UNION ALL SELECT 'accounts', submission_date, id_bucket, mau FROM account_mau_raw
    )
    GROUP BY family, submission_date, bucket
)
SELECT today.family, today.submission_date,
    CAST(sum(today.n - earlier.n) AS BIGINT) AS mau_week_change,
    sqrt(20 * var_samp(today.n - earlier.n)) AS standard_error,
    abs(mau_week_change) > 2.093 * standard_error AS is_significant
FROM buckets today
JOIN buckets earlier ON earlier.family = today.family AND earlier.bucket = today.bucket
    AND earlier.submission_date = today.submission_date - 7
GROUP BY today.family, today.submission_date
