-- One row per desktop client and day.
SELECT DISTINCT
    submission_date_s3 AS day, client_id, active_hours_sum, attribution.*,
    scalar_parent_browser_engagement_total_uri_count_sum,
    country, distribution_id, normalized_channel, app_version,
    coalesce(scalar_parent_browser_engagement_total_uri_count_sum >= 5, false) AS visited
FROM desktop_daily
WHERE client_id IS NOT NULL
