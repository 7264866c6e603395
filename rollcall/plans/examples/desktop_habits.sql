-- What each desktop client usually does, over its history up to the day of the run.
WITH days AS (
    SELECT DISTINCT
        submission_date_s3 AS day, client_id, country, attribution, active_hours_sum AS hours,
        scalar_parent_browser_engagement_total_uri_count_sum AS pages
    FROM desktop_daily
    WHERE client_id IS NOT NULL AND submission_date_s3 <= :submission_date
),
histories AS (
    -- Without copies, the calendar bounds each list.
    SELECT client_id,
        sort_array(collect_list(struct(day, country, attribution, hours, pages))) AS history
    FROM days
    GROUP BY client_id
),
habits AS (
    SELECT client_id,
        mode_last(history.pages) AS usual_pages,
        mode_last(transform(history, d -> d.pages >= 5)) AS usually_visited,
        mode_last(history.attribution) AS attribution,
        get_key(transform(history, d -> struct(d.country AS key, d.day AS value)), 'US')
            AS first_us_day,
        get_key(
            transform(history, d -> struct(d.day AS key, d.hours AS value)),
            date_sub(:submission_date, 7)
        ) AS hours_week_before
    FROM histories
)
SELECT :submission_date AS submission_date, client_id, usual_pages, usually_visited,
    attribution.*, first_us_day, hours_week_before
FROM habits
