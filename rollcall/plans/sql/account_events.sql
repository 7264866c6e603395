-- Every row of the three account logs.
SELECT *, CAST(log_timestamp AS DATE) AS day,
    coalesce(country IN ('United States', 'France', 'Germany', 'United Kingdom', 'Canada'), false)
        AS tier1
FROM (
    SELECT 'auth' AS log_name, * EXCLUDE (json_payload), unnest(json_payload.fields)
    FROM account_auth_events
    UNION ALL BY NAME
    SELECT 'content' AS log_name, * EXCLUDE (json_payload), unnest(json_payload.fields)
    FROM account_content_events
    UNION ALL BY NAME
    SELECT 'bounce' AS log_name, * EXCLUDE (json_payload), unnest(json_payload.fields)
    FROM account_bounce_events
)
