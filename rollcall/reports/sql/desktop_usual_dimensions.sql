-- uses: desktop_days
SELECT usual.*, count(*) AS active_days, count(*) FILTER (d.country = usual.country) AS country_days
FROM (
    SELECT client_id, mode(country ORDER BY day DESC) AS country,
        mode(normalized_channel ORDER BY day DESC) AS normalized_channel,
        mode(app_version ORDER BY day DESC) AS app_version
    FROM desktop_days GROUP BY client_id
) usual
JOIN desktop_days d ON d.client_id = usual.client_id
GROUP BY ALL
