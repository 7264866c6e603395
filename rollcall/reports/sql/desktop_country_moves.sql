-- uses: desktop_days
SELECT CAST(date_trunc('month', later.day) AS DATE) AS month_start,
    earlier.country AS from_country, later.country AS to_country,
    count(*) AS moves, count(DISTINCT later.client_id) AS clients,
    count(*) FILTER (later.country IN ('US', 'FR', 'DE', 'UK', 'CA'))
        - count(*) FILTER (earlier.country IN ('US', 'FR', 'DE', 'UK', 'CA')) AS tier1_change
FROM desktop_days later
ASOF JOIN desktop_days earlier ON earlier.client_id = later.client_id AND later.day > earlier.day
WHERE later.day - earlier.day <= 28 AND later.country IS DISTINCT FROM earlier.country
GROUP BY 1, 2, 3
