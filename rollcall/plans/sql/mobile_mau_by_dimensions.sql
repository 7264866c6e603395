-- uses: mobile_last_seen, mobile_products
SELECT submission_date, CAST('0x' || md5(client_id)[:8] AS BIGINT) % 20 AS id_bucket,
    product, normalized_channel, campaign, country, distribution_id,
    count(*) AS mau,
    count(*) FILTER (date_last_seen >= submission_date - 6) AS wau,
    count(*) FILTER (date_last_seen = submission_date) AS dau
FROM mobile_last_seen JOIN mobile_products USING (app_name, os)
WHERE submission_date >= DATE '2017-01-28'
GROUP BY ALL
