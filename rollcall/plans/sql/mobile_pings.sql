-- The pings that stand for a client.
SELECT * EXCLUDE (client_id), client_id AS sent_id, lower(client_id) AS client_id,
    submission_date_s3 AS day
FROM core_pings
WHERE lower(client_id) <> 'c0ffeec0-ffee-c0ff-eec0-ffeec0ffeec0'
