-- uses: mobile_clients_daily
SELECT submission_date, app_name, metadata_app_version, count(*) AS dau,
    count(*) / sum(count(*)) OVER (PARTITION BY submission_date, app_name) AS dau_share,
    CAST(submission_date - min(submission_date) OVER (PARTITION BY app_name, metadata_app_version)
        AS INTEGER) AS days_since_first_seen
FROM mobile_clients_daily
WHERE app_name IN ('Heron', 'Lumen', 'Wren', 'HeronTV', 'HeronHub')
GROUP BY 1, 2, 3
