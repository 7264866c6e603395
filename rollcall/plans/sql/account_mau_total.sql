-- uses: reported_account_users
SELECT submission_date,
    count(*) AS mau, count(*) FILTER (age <= 6) AS wau, count(*) FILTER (age = 0) AS dau,
    count(*) FILTER (tier1) AS tier1_mau,
    count(*) FILTER (tier1 AND age <= 6) AS tier1_wau,
    count(*) FILTER (tier1 AND age = 0) AS tier1_dau
FROM reported_account_users
GROUP BY ALL
