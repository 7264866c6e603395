WITH dimension_values(source_table, day, id, dimension, value) AS (
    SELECT 'desktop_daily', submission_date_s3, client_id,
        unnest(['country', 'distribution_id', 'source']),
        unnest([country, distribution_id, attribution.source])
    FROM desktop_daily
    UNION
    SELECT 'core_pings', submission_date_s3, ingest_id::VARCHAR,
        unnest(['app_name', 'os', 'geo_country']), unnest([app_name, os, metadata.geo_country])
    FROM core_pings
    UNION
    SELECT log_name, log_timestamp::DATE, entry_id::VARCHAR, unnest(['country', 'event_type']),
        unnest([json_payload.fields.country, json_payload.fields.event_type])
    FROM (
        SELECT 'account_auth_events' AS log_name, * FROM account_auth_events
        UNION ALL SELECT 'account_content_events', * FROM account_content_events
    )
),
compared AS (
    SELECT source_table, dimension, submission_date, value,
        count(*) FILTER (day = submission_date) AS today, count(*) - today AS earlier,
        sum(today) OVER whole AS row_count, sum(earlier) OVER whole AS baseline_rows
    FROM dimension_values
    JOIN (SELECT DISTINCT source_table, day AS submission_date FROM dimension_values)
        USING (source_table)
    WHERE submission_date - day BETWEEN 0 AND 28
    GROUP BY source_table, dimension, submission_date, value
    WINDOW whole AS (PARTITION BY source_table, dimension, submission_date)
)
SELECT source_table, dimension, submission_date,
    row_count::BIGINT AS row_count, baseline_rows::BIGINT AS baseline_rows,
    sum(greatest(today / row_count - earlier / baseline_rows, 0)) AS drift,
    first(value ORDER BY earlier * row_count - today * baseline_rows, value NULLS FIRST)
        AS top_value,
    count(*) FILTER (earlier = 0) AS new_values
FROM compared
WHERE baseline_rows > 0
GROUP BY ALL
