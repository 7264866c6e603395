-- uses: desktop_users
SELECT submission_date, CAST(grouping(country, source, distribution_id) AS INTEGER) AS rolled_up,
    country, source, distribution_id,
    count(*) AS mau, count(*) FILTER (age <= 6) AS wau, count(*) FILTER (age = 0) AS dau
FROM desktop_users
GROUP BY submission_date, CUBE (country, source, distribution_id)
