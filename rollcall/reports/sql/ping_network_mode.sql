SELECT ingest_id, network, coalesce(n, 0) AS occurrences
FROM (SELECT DISTINCT ingest_id FROM core_pings)
LEFT JOIN (
    SELECT ingest_id, network, count(DISTINCT place) AS n
    FROM (
        SELECT ingest_id, unnest(networks) AS network, generate_subscripts(networks, 1) AS place
        FROM core_pings
    )
    WHERE network IS NOT NULL
    GROUP BY ingest_id, network
    QUALIFY rank() OVER (PARTITION BY ingest_id ORDER BY (n, max(place)) DESC) = 1
) USING (ingest_id)
