-- uses: mobile_last_seen
SELECT submission_date, count(*) AS mau,
    count(*) FILTER (date_last_seen_in_tier1_country = date_last_seen) AS tier1_mau_exclusive,
    count(date_last_seen_in_tier1_country) AS tier1_mau_inclusive
FROM mobile_last_seen
GROUP BY ALL
