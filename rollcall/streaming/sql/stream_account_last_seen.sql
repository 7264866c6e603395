-- uses: account_last_seen
SELECT user_id, submission_date, date_last_seen, submission_date - date_last_seen AS days_since_seen,
    date_last_seen_in_tier1_country
FROM account_last_seen
WHERE submission_date = (SELECT max(day) FROM account_events)
