-- Within a run of equal values, a row's two positions differ by the same amount.
-- uses: desktop_days
SELECT client_id, min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY client_id ORDER BY min(day)) - 1 AS valid_to,
    country, normalized_channel, app_version, distribution_id, count(*) AS active_days
FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY day) - row_number() OVER (
        PARTITION BY client_id, country, normalized_channel, app_version, distribution_id
        ORDER BY day) AS run
    FROM desktop_days
)
GROUP BY client_id, run, country, normalized_channel, app_version, distribution_id
