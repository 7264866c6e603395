-- uses: account_users
SELECT * EXCLUDE (origin) FROM account_users
WHERE origin = 'export' AND submission_date <= (SELECT max(event_date) FROM account_export_events)
