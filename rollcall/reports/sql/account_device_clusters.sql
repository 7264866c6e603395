-- Every user's id spreads along shared devices for as long as it is the smaller one.
-- uses: account_events
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, device_id FROM account_events
    WHERE user_id IS NOT NULL AND device_id IS NOT NULL
), reached AS (
    SELECT DISTINCT user_id, user_id AS label FROM links
    UNION
    SELECT user_id, label
    FROM (SELECT device_id, min(label) AS label FROM reached JOIN links USING (user_id) GROUP BY 1)
    JOIN links USING (device_id)
    WHERE label < user_id
), members AS (
    SELECT user_id, min(label) AS cluster_id FROM reached GROUP BY ALL
)
SELECT user_id, cluster_id, cluster_users, cluster_devices
FROM members
JOIN (
    SELECT cluster_id, count(DISTINCT user_id) AS cluster_users,
        count(DISTINCT device_id) AS cluster_devices
    FROM members JOIN links USING (user_id) GROUP BY ALL
) USING (cluster_id)
