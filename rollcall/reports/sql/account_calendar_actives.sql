-- uses: active_events
SELECT period_kind, CAST(date_trunc(period_kind, day) AS DATE) AS period_start,
    count(DISTINCT user_id) AS users, count(DISTINCT (user_id, day)) AS user_days,
    count(DISTINCT user_id) FILTER (tier1) AS tier1_users
FROM active_events, unnest(['week', 'month']) kinds(period_kind)
WHERE origin = 'live'
GROUP BY ALL
