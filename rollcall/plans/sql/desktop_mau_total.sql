-- uses: desktop_windows
SELECT submission_date,
    count(DISTINCT client_id) AS mau,
    count(DISTINCT client_id) FILTER (age <= 6) AS wau,
    count(DISTINCT client_id) FILTER (age = 0) AS dau,
    count(DISTINCT client_id) FILTER (visited) AS visited_5_uri_mau,
    count(DISTINCT client_id) FILTER (visited AND age <= 6) AS visited_5_uri_wau,
    count(DISTINCT client_id) FILTER (visited AND age = 0) AS visited_5_uri_dau
FROM desktop_windows
GROUP BY ALL
