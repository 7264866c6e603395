SELECT submission_date_s3, count(*) AS row_count, count(DISTINCT ingest_id) AS pings,
    count(DISTINCT ingest_id) FILTER (client_id IS NULL) AS null_client,
    count(DISTINCT ingest_id) FILTER (lower(client_id) = 'c0ffeec0-ffee-c0ff-eec0-ffeec0ffeec0')
        AS placeholder,
    count(DISTINCT ingest_id) FILTER (metadata.document_id IS NULL) AS null_document,
    count(DISTINCT ingest_id) FILTER (client_id IS NOT NULL AND ingest_id > first_sent) AS resent,
    count(DISTINCT ingest_id) FILTER (least(sessions, durations, flash_usage) < 0
        OR greatest(sessions, durations, flash_usage) > 100000) AS out_of_range,
    count(DISTINCT ingest_id) FILTER (profile_date NOT BETWEEN -719162 AND 2932896)
        AS bad_profile_date,
    count(DISTINCT ingest_id) FILTER (metadata.timestamp < submission_date_s3) AS late,
    count(DISTINCT ingest_id) FILTER ((os IN ('Android', 'iOS')
        AND app_name IN ('Heron', 'Lumen', 'Wren', 'HeronTV', 'HeronHub')) IS NOT TRUE)
        AS unknown_product
FROM (
    SELECT *, min(ingest_id) OVER (PARTITION BY submission_date_s3, client_id, metadata.document_id)
        AS first_sent
    FROM core_pings
)
GROUP BY ALL
