-- The waiting JSON lines, with a document for each that is one standard JSON object.
-- DuckDB also takes NaN, infinity and trailing commas, so those are ruled out beforehand.
SELECT line_id, file_name,
    CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(line, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN line END AS document
FROM landing_lines
WHERE file_name LIKE '%.ndjson'
