-- uses: json_lines
WITH fields AS (
    SELECT line_id, document IS NULL AS malformed,
        json_extract_string(document, ['$.submission_date_s3', '$.client_id', '$.active_hours_sum',
            '$.attribution.source', '$.scalar_parent_browser_engagement_total_uri_count_sum']) AS v,
        json_type(document, ['$.submission_date_s3', '$.client_id', '$.active_hours_sum',
            '$.attribution.source', '$.scalar_parent_browser_engagement_total_uri_count_sum']) AS t
    FROM json_lines
), judged AS (
    SELECT line_id, CASE
        WHEN malformed THEN 'malformed'
        WHEN list_count(v[1:4]) < 4 THEN 'missing'
        WHEN regexp_full_match(v[1], '\d{4}-\d\d-\d\d') AND year(TRY_CAST(v[1] AS DATE)) > 0
            AND t[2] = 'VARCHAR' AND t[3] IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND t[4] = 'VARCHAR'
            AND (v[5] IS NULL
                OR t[5] IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v[5] AS BIGINT) IS NOT NULL)
            THEN 'ok'
        ELSE 'bad_type' END AS status,
        CASE WHEN status = 'ok' THEN v END AS good
    FROM fields
)
SELECT line_id, status, CAST(good[1] AS DATE) AS submission_date_s3, good[2] AS client_id,
    CAST(good[3] AS DOUBLE) AS active_hours_sum, good[4] AS source,
    CAST(good[5] AS BIGINT) AS scalar_parent_browser_engagement_total_uri_count_sum
FROM judged
