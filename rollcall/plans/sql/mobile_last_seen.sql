-- uses: mobile_clients_daily, mobile_calendar
SELECT c.submission_date, d.submission_date AS date_last_seen,
    max(d.submission_date) FILTER (country IN ('US', 'FR', 'DE', 'UK', 'CA')) OVER client
        AS date_last_seen_in_tier1_country,
    d.* EXCLUDE (submission_date)
FROM mobile_calendar c
JOIN mobile_clients_daily d ON d.submission_date BETWEEN c.submission_date - 27 AND c.submission_date
WINDOW client AS (PARTITION BY c.submission_date, client_id)
QUALIFY d.submission_date = max(d.submission_date) OVER client
