-- uses: desktop_users
SELECT submission_date, country,
    count(*) AS mau, count(*) FILTER (age <= 6) AS wau, count(*) FILTER (age = 0) AS dau,
    CASE submission_date WHEN (SELECT max(submission_date_s3) FROM desktop_daily)
        THEN 'live' ELSE 'stored' END AS origin
FROM desktop_users
GROUP BY submission_date, country
