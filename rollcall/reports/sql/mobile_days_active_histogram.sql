-- uses: mobile_pings, mobile_calendar
SELECT submission_date, days_active, count(*) AS clients, share_at_least
FROM (
    SELECT submission_date, CAST(count(DISTINCT day) AS INTEGER) AS days_active,
        cume_dist() OVER (PARTITION BY submission_date ORDER BY days_active DESC) AS share_at_least
    FROM mobile_pings JOIN mobile_calendar ON day BETWEEN submission_date - 27 AND submission_date
    GROUP BY submission_date, client_id
)
GROUP BY ALL
