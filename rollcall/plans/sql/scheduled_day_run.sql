-- uses: desktop_days, mobile_pings, active_events
SELECT family, DATE '2019-04-30' AS submission_date,
    count(*) FILTER (newest = 0) AS daily_rows,
    count(*) FILTER (newest <= 27) AS last_seen_rows,
    count(*) FILTER (oldest = 0) AS entered,
    count(*) FILTER (newest = 28) AS expired
FROM unnest(['desktop', 'mobile', 'accounts']) families(family)
LEFT JOIN (
    SELECT family, id, min(DATE '2019-04-30' - day) AS newest, max(DATE '2019-04-30' - day) AS oldest
    FROM (
        SELECT 'desktop' AS family, client_id AS id, day FROM desktop_days
        UNION ALL SELECT 'mobile', client_id, day FROM mobile_pings
        UNION ALL SELECT 'accounts', user_id, day FROM active_events WHERE origin = 'live'
    )
    WHERE DATE '2019-04-30' - day BETWEEN 0 AND 28
    GROUP BY ALL
) USING (family)
GROUP BY family
