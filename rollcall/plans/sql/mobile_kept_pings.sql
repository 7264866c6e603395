-- The last ping of each document, with its place in the order of all pings.
-- uses: mobile_pings
SELECT *
FROM (
    SELECT *, row_number() OVER (ORDER BY metadata.timestamp NULLS FIRST, ingest_id) AS place
    FROM mobile_pings
)
QUALIFY place = max(place) OVER (PARTITION BY sent_id, day, metadata.document_id)
