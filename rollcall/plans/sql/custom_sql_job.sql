-- DuckDB's mode() skips nulls and gives a tie to the value that it meets first.
SELECT DATE '2019-04-30' AS submission_date, client_id, usual_pages, usually_visited,
    usual->>'source' AS source, usual->>'medium' AS medium,
    usual->>'campaign' AS campaign, usual->>'content' AS content, first_us_day, hours_week_before
FROM (
    SELECT client_id,
        mode(pages ORDER BY day DESC) AS usual_pages,
        mode(pages >= 5 ORDER BY day DESC) AS usually_visited,
        mode(to_json(attribution)::VARCHAR ORDER BY day DESC) AS usual,
        min(day) FILTER (country = 'US') AS first_us_day,
        any_value(active_hours_sum) FILTER (day = '2019-04-23') AS hours_week_before
    FROM (
        SELECT DISTINCT *, submission_date_s3 AS day,
            scalar_parent_browser_engagement_total_uri_count_sum AS pages
        FROM desktop_daily
        WHERE client_id IS NOT NULL AND submission_date_s3 <= '2019-04-30'
    )
    GROUP BY client_id
)
