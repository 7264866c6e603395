-- DuckDB's mode() skips nulls and gives a tie to the value that it meets first.
-- uses: mobile_kept_pings
SELECT day AS submission_date, client_id,
    CASE WHEN min(profile_date) BETWEEN -719162 AND 2932896
        THEN DATE '1970-01-01' + CAST(min(profile_date) AS INTEGER) END AS profile_date,
    CAST(sum(CASE WHEN COLUMNS(['sessions', 'durations', 'flash_usage']) BETWEEN 0 AND 100000
        THEN COLUMNS(['sessions', 'durations', 'flash_usage']) ELSE 0 END) AS BIGINT),
    mode(COLUMNS(* EXCLUDE (day, client_id, place, profile_date, sessions, durations, flash_usage))
        ORDER BY place)
FROM (
    SELECT day, client_id, place, profile_date, sessions, durations, flash_usage,
        app_name, os, metadata.geo_country AS country, metadata.geo_city AS city,
        metadata.app_build_id, metadata.normalized_channel, locale, osversion, device, arch,
        default_search, distribution_id, campaign, campaign_id, default_browser,
        show_tracker_stats_share, metadata_app_version, bug_1501329_affected
    FROM mobile_kept_pings
)
GROUP BY day, client_id
