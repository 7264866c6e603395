-- uses: mobile_last_seen, mobile_products
SELECT submission_date, product,
    count(*) AS mau, count(*) FILTER (age <= 6) AS wau, count(*) FILTER (age = 0) AS dau,
    count(*) FILTER (tier1) AS tier1_mau,
    count(*) FILTER (tier1 AND age <= 6) AS tier1_wau,
    count(*) FILTER (tier1 AND age = 0) AS tier1_dau
FROM (
    SELECT *, submission_date - date_last_seen AS age,
        country IN ('US', 'FR', 'DE', 'UK', 'CA') AS tier1
    FROM mobile_last_seen JOIN mobile_products USING (app_name, os)
)
GROUP BY ALL
