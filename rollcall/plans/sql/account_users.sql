-- The monthly users of each source on every day that has any, also past the end of the data.
-- uses: account_days
SELECT origin, submission_date, day AS date_last_seen,
    max(day) FILTER (seen_in_tier1_country) OVER account AS date_last_seen_in_tier1_country,
    user_id, country
FROM (SELECT *, day + CAST(unnest(range(28)) AS INTEGER) AS submission_date FROM account_days)
WINDOW account AS (PARTITION BY origin, submission_date, user_id)
QUALIFY day = max(day) OVER account
