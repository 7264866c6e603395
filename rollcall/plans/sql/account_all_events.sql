-- uses: account_events
SELECT log_timestamp AS submission_timestamp, user_id, country, event_type FROM account_events
