-- uses: account_days
SELECT day AS submission_date, user_id, country, seen_in_tier1_country
FROM account_days WHERE origin = 'live'
