-- uses: json_lines
WITH RECURSIVE members AS (
    SELECT line_id, CAST(NULL AS VARCHAR) AS field_path, CAST(document AS JSON) AS content
    FROM json_lines WHERE document IS NOT NULL
    UNION ALL
    SELECT line_id, concat_ws('.', field_path, member.key), member.value
    FROM (FROM members WHERE json_type(content) = 'OBJECT'), json_each(content) member
), kinds AS (
    SELECT DISTINCT line_id, field_path, CASE
        WHEN content IS NULL THEN 'null'
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) LIKE '%BIGINT' AND TRY_CAST(content AS BIGINT) IS NOT NULL
            THEN 'integer'
        WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'float'
        ELSE lower(json_type(content)) END AS kind
    FROM members WHERE field_path IS NOT NULL
), paths AS (
    SELECT field_path, list(DISTINCT kind ORDER BY kind) FILTER (kind <> 'null') AS seen,
        bool_or(kind = 'null') OR count(DISTINCT line_id) < (SELECT count(document) FROM json_lines)
            AS is_nullable
    FROM kinds GROUP BY field_path
)
SELECT field_path, kind, count(*) AS line_count,
    CASE WHEN len(seen) = 1 THEN seen[1] WHEN seen = ['float', 'integer'] THEN 'float'
        ELSE 'string' END AS detected_kind,
    is_nullable
FROM kinds JOIN paths USING (field_path)
GROUP BY ALL
