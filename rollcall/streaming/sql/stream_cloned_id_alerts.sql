SELECT submission_date_s3, lower(client_id) AS client_id,
    count(DISTINCT device) AS devices, count(DISTINCT ingest_id) AS pings
FROM core_pings
WHERE client_id IS NOT NULL
GROUP BY 1, 2
HAVING devices >= 3
