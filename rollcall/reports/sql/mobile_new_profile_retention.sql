-- uses: mobile_clients_daily, mobile_products
SELECT created AS profile_date, product, count(*) AS new_profiles,
    count(*) FILTER (last_seen >= created + 7) AS retained, retained / new_profiles AS retention
FROM (
    SELECT born.profile_date AS created, later.submission_date AS last_seen, born.app_name, born.os
    FROM mobile_clients_daily born
    JOIN mobile_clients_daily later ON later.client_id = born.client_id
        AND later.submission_date - born.submission_date BETWEEN 0 AND 13
    WHERE born.profile_date = born.submission_date
        AND born.submission_date + 13 <= (SELECT max(submission_date_s3) FROM core_pings)
    QUALIFY last_seen = max(last_seen) OVER (PARTITION BY born.client_id, created)
)
JOIN mobile_products USING (app_name, os)
GROUP BY created, product
