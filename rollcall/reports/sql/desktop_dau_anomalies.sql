-- uses: desktop_days, desktop_calendar
WITH counts AS (SELECT day, country, count(*) AS n FROM desktop_days GROUP BY ALL)
SELECT submission_date, countries.country, max(coalesce(n, 0)) FILTER (back = 0) AS dau,
    median(coalesce(n, 0)) FILTER (back > 0) AS expected,
    (dau - expected) / sqrt(expected + 1) AS score, abs(score) >= 3 AS is_anomaly
FROM (
    FROM desktop_calendar, (SELECT DISTINCT country FROM counts), unnest([0, 7, 14, 21, 28]) w(back)
) countries
LEFT JOIN counts
    ON day = submission_date - back AND counts.country IS NOT DISTINCT FROM countries.country
WHERE submission_date >= (SELECT min(submission_date_s3) + 28 FROM desktop_daily)
GROUP BY 1, 2
HAVING dau > 0 OR expected > 0
