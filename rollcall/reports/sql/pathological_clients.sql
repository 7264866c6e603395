SELECT submission_date_s3,
    CAST(row_number() OVER (one_day ORDER BY pings DESC, client_id) AS INTEGER) AS client_rank,
    client_id, pings, pings / sum(pings) OVER one_day AS ping_share, devices, countries
FROM (
    SELECT submission_date_s3, lower(client_id) AS client_id, count(DISTINCT ingest_id) AS pings,
        count(DISTINCT device) AS devices, count(DISTINCT metadata.geo_country) AS countries
    FROM core_pings WHERE client_id IS NOT NULL
    GROUP BY 1, 2
)
WINDOW one_day AS (PARTITION BY submission_date_s3)
QUALIFY client_rank <= 10
