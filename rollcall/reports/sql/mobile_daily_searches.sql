-- uses: mobile_kept_pings
SELECT day AS submission_date, split_part(entry.key, '.', 1) AS engine,
    CAST(coalesce(sum(entry.value) FILTER (entry.value BETWEEN 0 AND 100000), 0) AS BIGINT)
        AS searches,
    count(DISTINCT client_id) FILTER (entry.value BETWEEN 1 AND 100000) AS searching_clients
FROM (SELECT day, client_id, unnest(searches.key_value) AS entry FROM mobile_kept_pings)
WHERE entry.key IS NOT NULL
GROUP BY ALL
