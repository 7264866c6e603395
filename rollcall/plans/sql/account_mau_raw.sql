-- uses: reported_account_users
SELECT submission_date, CAST('0x' || md5(user_id)[:8] AS BIGINT) % 20 AS id_bucket, country,
    count(*) AS mau, count(*) FILTER (age <= 6) AS wau, count(*) FILTER (age = 0) AS dau,
    count(date_last_seen_in_tier1_country) AS mau_tier1_inclusive
FROM reported_account_users
GROUP BY ALL
