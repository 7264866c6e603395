-- uses: desktop_days, desktop_calendar
SELECT submission_date,
    count(*) FILTER (newest <= 27) AS mau,
    count(*) FILTER (newest = 0 AND previous IS NULL) AS new_clients,
    count(*) FILTER (newest = 0 AND previous > 28) AS resurrected,
    count(*) FILTER (newest = 28) AS churned
FROM (
    SELECT submission_date, client_id, min(submission_date - day) AS newest,
        min(submission_date - day) FILTER (day < submission_date) AS previous
    FROM desktop_calendar JOIN desktop_days ON day <= submission_date
    GROUP BY ALL
)
WHERE newest <= 28
GROUP BY ALL
