-- uses: desktop_users
SELECT submission_date, count(*) AS sample_mau,
    count(*) FILTER (age <= 6) AS sample_wau, count(*) FILTER (age = 0) AS sample_dau,
    10 * sample_mau AS estimated_mau, 10 * sample_wau AS estimated_wau,
    10 * sample_dau AS estimated_dau
FROM desktop_users
WHERE id_bucket IN (0, 1)
GROUP BY submission_date
