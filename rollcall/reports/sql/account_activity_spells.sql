-- uses: account_users_daily
WITH starts AS (
    SELECT user_id, submission_date AS first_day,
        CAST(row_number() OVER (PARTITION BY user_id ORDER BY first_day) AS INTEGER) AS spell_number
    FROM account_users_daily d
    WHERE NOT EXISTS (
        FROM account_users_daily earlier
        WHERE earlier.user_id = d.user_id
            AND d.submission_date - earlier.submission_date BETWEEN 1 AND 28)
)
SELECT d.user_id, spell_number, first_day, max(submission_date) AS last_day, count(*) AS active_days,
    last_day >= (SELECT max(day) - 27 FROM account_events) AS is_open
FROM account_users_daily d ASOF JOIN starts s ON s.user_id = d.user_id AND submission_date >= first_day
GROUP BY 1, 2, 3
