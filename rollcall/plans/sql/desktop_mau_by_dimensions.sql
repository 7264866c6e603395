-- uses: desktop_users
SELECT submission_date, id_bucket, source, medium, campaign, content, country, distribution_id,
    count(*) AS mau, count(*) FILTER (age <= 6) AS wau, count(*) FILTER (age = 0) AS dau,
    count(visited_age) AS visited_5_uri_mau,
    count(*) FILTER (visited_age <= 6) AS visited_5_uri_wau,
    count(*) FILTER (visited_age = 0) AS visited_5_uri_dau
FROM desktop_users
GROUP BY ALL
