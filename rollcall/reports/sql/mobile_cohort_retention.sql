-- uses: mobile_pings
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT client_id, CAST(date_trunc('week', min(day)) AS DATE) AS cohort_week
        FROM mobile_pings GROUP BY client_id
    )
)
SELECT cohort_week, CAST((day - cohort_week) // 7 AS INTEGER) AS week_offset, cohort_size,
    count(DISTINCT client_id) AS retained, retained / cohort_size AS retention
FROM mobile_pings JOIN cohorts USING (client_id)
GROUP BY 1, 2, 3
