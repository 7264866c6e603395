SELECT ingest_id, submission_date_s3, lower(p.client_id) AS client_id, metadata.document_id,
    metadata.timestamp AS ping_timestamp, sessions, durations, count(*) OVER document AS versions
FROM (SELECT DISTINCT ON (ingest_id) * FROM core_pings) p
WHERE p.client_id IS NOT NULL
WINDOW document AS (PARTITION BY p.client_id, submission_date_s3, metadata.document_id)
QUALIFY row_number() OVER (document ORDER BY metadata.timestamp NULLS FIRST, ingest_id) = versions
