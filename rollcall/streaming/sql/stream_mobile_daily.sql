-- uses: mobile_clients_daily
SELECT submission_date, client_id, pings, sessions, durations, app_name, os, country
FROM mobile_clients_daily
JOIN (SELECT day AS submission_date, client_id, count(*) AS pings FROM mobile_kept_pings GROUP BY ALL)
    USING (submission_date, client_id)
