-- DuckDB measures edits in bytes, so every other character first becomes one byte.
SELECT app_name, pings, clients, first_day, last_day,
    first(known ORDER BY edits, known) FILTER (edits <= 2) AS nearest_known
FROM (
    SELECT *, levenshtein(lower(regexp_replace(app_name, '[^A-Za-z]', '#', 'g')), lower(known)) AS edits
    FROM (
        SELECT app_name, count(DISTINCT ingest_id) AS pings,
            count(DISTINCT lower(client_id)) AS clients,
            min(submission_date_s3) AS first_day, max(submission_date_s3) AS last_day
        FROM core_pings
        WHERE app_name NOT IN ('Heron', 'HeronHub', 'HeronTV', 'Lumen', 'Wren')
        GROUP BY ALL
    ), unnest(['Heron', 'HeronHub', 'HeronTV', 'Lumen', 'Wren']) names(known)
)
GROUP BY ALL
