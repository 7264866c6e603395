-- uses: desktop_days
SELECT client_id, min(day) AS first_seen, max(day) AS last_seen, count(*) AS active_days,
    arg_min_null(source, day) AS first_source, arg_max_null(country, day) AS last_country,
    max(day) FILTER (visited) AS last_visited_5_uri
FROM desktop_days
GROUP BY ALL
