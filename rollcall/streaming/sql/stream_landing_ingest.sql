-- uses: load_desktop_ndjson
SELECT file_name, count(*) FILTER (status = 'ok') AS accepted,
    count(*) FILTER (status <> 'ok') AS rejected, count(DISTINCT client_id) AS clients
FROM load_desktop_ndjson JOIN landing_lines USING (line_id)
GROUP BY ALL
