-- uses: account_events
SELECT b.entry_id, b.user_id, b.log_timestamp AS bounced_at,
    e.country, e.log_timestamp AS country_seen_at
FROM (FROM account_events WHERE log_name = 'bounce') b
LEFT JOIN (FROM account_events WHERE country IS NOT NULL) e ON e.user_id = b.user_id
    AND e.log_timestamp BETWEEN b.log_timestamp - INTERVAL 28 DAY AND b.log_timestamp
QUALIFY row_number() OVER (PARTITION BY b.entry_id ORDER BY e.log_timestamp DESC, e.country) = 1
