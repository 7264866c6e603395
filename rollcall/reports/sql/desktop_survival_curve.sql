-- uses: new_desktop_clients
WITH lapses AS (
    SELECT client_id, min(day) AS lapse_day
    FROM desktop_days d
    WHERE NOT EXISTS (
        FROM desktop_days later
        WHERE later.client_id = d.client_id AND later.day BETWEEN d.day + 1 AND d.day + 28)
    GROUP BY ALL
), lives AS (
    SELECT normalized_channel, lapse_day <= last_day - 28 AS has_lapsed,
        CAST(CASE WHEN has_lapsed THEN lapse_day ELSE last_day - 28 END - day AS INTEGER) AS age_days
    FROM new_desktop_clients JOIN lapses USING (client_id)
    WHERE day <= last_day - 28
), steps AS (
    SELECT normalized_channel, age_days,
        (SELECT count(*) FROM lives other
            WHERE other.normalized_channel IS NOT DISTINCT FROM own.normalized_channel
                AND other.age_days >= own.age_days) AS at_risk,
        count(*) AS lapsed
    FROM lives own WHERE has_lapsed
    GROUP BY 1, 2
)
SELECT *, product(1 - lapsed / at_risk) OVER (PARTITION BY normalized_channel ORDER BY age_days)
    AS survival
FROM steps
