-- uses: account_mau_raw
SELECT counts.* REPLACE (coalesce(code, 'Other') AS country)
FROM account_mau_raw counts
LEFT JOIN (VALUES ('United States', 'US'), ('France', 'FR'), ('Germany', 'DE'),
    ('United Kingdom', 'UK'), ('Canada', 'CA')) codes(long_name, code) ON country = long_name
