SELECT lower(p.client_id) AS client_id, metadata.document_id, min(p.ingest_id) AS ingest_id,
    arg_min(p.submission_date_s3, p.ingest_id) AS submission_date_s3,
    arg_min_null(durations, p.ingest_id) AS durations,
    count(DISTINCT p.ingest_id) AS deliveries, count(DISTINCT p.submission_date_s3) AS delivery_days
FROM core_pings p
WHERE p.client_id IS NOT NULL AND metadata.document_id IS NOT NULL
GROUP BY 1, 2
