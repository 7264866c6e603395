-- uses: desktop_users
SELECT submission_date, metric, CAST(sum(n) AS BIGINT) AS users,
    sqrt(20 * var_samp(n)) AS standard_error,
    users - 2.093 * standard_error AS ci_low, users + 2.093 * standard_error AS ci_high
FROM (
    SELECT submission_date, metric, bucket, count(*) FILTER (id_bucket = bucket AND age < days) AS n
    FROM desktop_users, range(20) buckets(bucket),
        (VALUES ('mau', 28), ('wau', 7), ('dau', 1)) metrics(metric, days)
    GROUP BY ALL
)
GROUP BY submission_date, metric
