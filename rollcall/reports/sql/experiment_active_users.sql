-- uses: mobile_pings, mobile_calendar
SELECT submission_date, experiment, count(DISTINCT client_id) AS mau,
    count(DISTINCT client_id) FILTER (day >= submission_date - 6) AS wau,
    count(DISTINCT client_id) FILTER (day = submission_date) AS dau
FROM (SELECT DISTINCT day, client_id, unnest(experiments) AS experiment FROM mobile_pings)
JOIN mobile_calendar ON day BETWEEN submission_date - 27 AND submission_date
WHERE experiment IS NOT NULL
GROUP BY ALL
