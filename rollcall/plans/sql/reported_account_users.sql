-- Each day's monthly account users, from the source that is in force on that day.
-- uses: account_users
SELECT *, submission_date - date_last_seen AS age,
    country IN ('United States', 'France', 'Germany', 'United Kingdom', 'Canada') AS tier1
FROM account_users
WHERE CASE origin
    WHEN 'export' THEN submission_date BETWEEN DATE '2017-10-28' AND DATE '2019-03-27'
    ELSE submission_date BETWEEN DATE '2019-03-28' AND (SELECT max(day) FROM account_events) END
