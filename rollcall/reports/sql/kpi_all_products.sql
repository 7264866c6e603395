-- uses: desktop_mau_by_dimensions, mobile_mau_by_product, account_mau_total
WITH browsers AS (
    SELECT 'desktop' AS family, submission_date, mau, wau, dau,
        CASE WHEN country IN ('US', 'FR', 'DE', 'UK', 'CA') THEN mau ELSE 0 END AS tier1_mau
    FROM desktop_mau_by_dimensions
    UNION ALL
    SELECT 'mobile', submission_date, mau, wau, dau, tier1_mau FROM mobile_mau_by_product
), totals AS (
    SELECT family, submission_date, CAST(sum(COLUMNS('au$')) AS BIGINT)
    FROM (
        FROM browsers
        UNION ALL SELECT * REPLACE ('all_browsers' AS family) FROM browsers
        UNION ALL SELECT 'accounts', submission_date, mau, wau, dau, tier1_mau FROM account_mau_total
    )
    GROUP BY ALL
)
SELECT today.*, today.mau - earlier.mau AS mau_week_change
FROM totals today
LEFT JOIN totals earlier
    ON earlier.family = today.family AND earlier.submission_date = today.submission_date - 7
