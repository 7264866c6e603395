-- uses: desktop_users
SELECT submission_date, normalized_channel, mau, dau, dau / mau AS stickiness,
    CASE WHEN count(ratio) = 20 THEN sqrt(19 * var_pop(ratio)) END AS standard_error
FROM (
    SELECT submission_date, normalized_channel, left_out,
        count(*) AS mau, count(*) FILTER (age = 0) AS dau,
        avg(CAST(age = 0 AS INTEGER)) FILTER (id_bucket <> left_out) AS ratio
    FROM desktop_users, range(20) buckets(left_out)
    GROUP BY ALL
)
GROUP BY submission_date, normalized_channel, mau, dau
