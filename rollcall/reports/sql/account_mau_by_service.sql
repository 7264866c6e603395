-- uses: active_events
SELECT day + age AS submission_date, service, count(DISTINCT user_id) AS mau,
    count(DISTINCT user_id) FILTER (age <= 6) AS wau,
    count(DISTINCT user_id) FILTER (age = 0) AS dau
FROM active_events, (SELECT CAST(unnest(range(28)) AS INTEGER) AS age)
WHERE origin = 'live' AND service IS NOT NULL
    AND day + age <= (SELECT max(day) FROM account_events)
GROUP BY ALL
