-- uses: account_users
SELECT * EXCLUDE (origin) FROM account_users
WHERE origin = 'live' AND submission_date <= (SELECT max(day) FROM account_events)
