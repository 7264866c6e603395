-- uses: desktop_days
SELECT CASE WHEN regexp_full_match(digits, '[0-9a-fA-F]{32}') THEN CAST(
        ((('0x' || digits[:16])::UBIGINT::UHUGEINT << 64) + ('0x' || digits[17:])::UBIGINT) % 100
        AS BIGINT) END AS bucket,
    count(DISTINCT client_id) AS clients, count(*) AS client_days,
    count(*) FILTER (visited) AS visited_5_uri_days,
    clients / (SELECT count(DISTINCT client_id) FROM desktop_days) AS client_share
FROM (SELECT *, replace(client_id, '-', '') AS digits FROM desktop_days)
GROUP BY 1
