-- uses: account_days
SELECT day AS submission_date, count(*) FILTER (len(origins) = 2) AS in_both,
    count(*) FILTER (origins = ['export']) AS export_only,
    count(*) FILTER (origins = ['live']) AS live_only,
    count(*) FILTER (verdicts = 2) AS tier1_disagree,
    in_both / nullif(count(origins), 0) AS agreement
FROM (SELECT DATE '2019-03-01' + CAST(n AS INTEGER) AS day FROM range(27) days(n))
LEFT JOIN (
    SELECT day, user_id, list(origin) AS origins, count(DISTINCT seen_in_tier1_country) AS verdicts
    FROM account_days GROUP BY ALL
) USING (day)
GROUP BY day
