-- uses: desktop_users
SELECT submission_date, normalized_channel,
    count(*) AS mau, count(*) FILTER (age <= 6) AS wau, count(*) FILTER (age = 0) AS dau
FROM desktop_users
GROUP BY ALL
