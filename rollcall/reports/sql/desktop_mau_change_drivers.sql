-- uses: desktop_users
WITH members AS (
    SELECT submission_date AS counted_on, unnest(['country', 'source', 'channel']) AS dimension,
        unnest([country, source, normalized_channel]) AS segment_value
    FROM desktop_users
), changes AS (
    SELECT submission_date, dimension, segment_value,
        count(*) FILTER (counted_on = submission_date) AS mau,
        count(*) FILTER (counted_on < submission_date) AS mau_week_before,
        mau - mau_week_before AS mau_change
    FROM (SELECT *, counted_on + unnest([0, 7]) AS submission_date FROM members)
    JOIN desktop_calendar USING (submission_date)
    GROUP BY 1, 2, 3
)
SELECT submission_date,
    CAST(row_number() OVER (PARTITION BY submission_date
        ORDER BY abs(mau_change) DESC, dimension, segment_value NULLS FIRST) AS INTEGER)
        AS driver_rank,
    * EXCLUDE (submission_date)
FROM changes
WHERE mau_change <> 0
QUALIFY driver_rank <= 5
