-- uses: account_events
SELECT log_name, date_trunc('hour', log_timestamp) AS hour_start,
    count(DISTINCT entry_id) FILTER (NOT late) AS events,
    count(DISTINCT user_id) FILTER (NOT late) AS users,
    count(DISTINCT entry_id) FILTER (late) AS late_events
FROM (SELECT *, receive_timestamp - INTERVAL 1 HOUR > log_timestamp AS late FROM account_events)
GROUP BY ALL
