SELECT coalesce(o.submission_date_s3, n.submission_date_s3) AS submission_date_s3,
    coalesce(o.client_id, n.client_id) AS client_id,
    CASE WHEN o.submission_date_s3 IS NULL THEN 'added'
        WHEN n.submission_date_s3 IS NULL THEN 'removed' ELSE 'changed' END AS status,
    CASE WHEN status = 'changed' THEN concat_ws(',',
        CASE WHEN o.active_hours_sum IS DISTINCT FROM n.active_hours_sum THEN 'active_hours_sum' END,
        CASE WHEN o.app_version IS DISTINCT FROM n.app_version THEN 'app_version' END,
        CASE WHEN o.attribution IS DISTINCT FROM n.attribution THEN 'attribution' END,
        CASE WHEN o.country IS DISTINCT FROM n.country THEN 'country' END,
        CASE WHEN o.distribution_id IS DISTINCT FROM n.distribution_id THEN 'distribution_id' END,
        CASE WHEN o.normalized_channel IS DISTINCT FROM n.normalized_channel
            THEN 'normalized_channel' END,
        CASE WHEN o.scalar_parent_browser_engagement_total_uri_count_sum
            IS DISTINCT FROM n.scalar_parent_browser_engagement_total_uri_count_sum
            THEN 'scalar_parent_browser_engagement_total_uri_count_sum' END) END AS changed_columns
FROM (
    SELECT DISTINCT * FROM desktop_daily
    WHERE submission_date_s3 IN (SELECT submission_date_s3 FROM desktop_restated)
) o
FULL JOIN (SELECT DISTINCT * FROM desktop_restated) n
    ON o.submission_date_s3 = n.submission_date_s3 AND o.client_id IS NOT DISTINCT FROM n.client_id
WHERE changed_columns IS DISTINCT FROM ''
