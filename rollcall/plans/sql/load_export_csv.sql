WITH fields AS (
    SELECT line_id, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){5}') AS well_formed,
        [nullif(CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS v
    FROM landing_lines
    WHERE file_name LIKE '%.csv'
), judged AS (
    SELECT line_id, CASE
        WHEN well_formed IS NOT TRUE THEN 'malformed'
        WHEN v[4] IS NULL THEN 'missing'
        WHEN length(v[4]) = 10 AND CAST(TRY_CAST(v[4] AS DATE) AS VARCHAR) = v[4] AND (v[5] IS NULL
            OR length(v[5]) = 19 AND CAST(TRY_CAST(v[5] AS TIMESTAMP) AS VARCHAR) = v[5]) THEN 'ok'
        ELSE 'bad_type' END AS status,
        CASE WHEN status = 'ok' THEN v END AS good
    FROM fields
)
SELECT line_id, status, good[1] AS user_id, good[2] AS event_type, good[3] AS country,
    CAST(good[4] AS DATE) AS event_date, CAST(good[5] AS TIMESTAMP) AS event_time
FROM judged
