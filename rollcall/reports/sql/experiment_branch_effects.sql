-- uses: mobile_pings, mobile_clients_daily
WITH enrolled AS (
    SELECT client_id, left(listed, -2) AS experiment, min(right(listed, 1)) AS branch,
        min(day) AS start
    FROM (SELECT client_id, day, unnest(experiments) AS listed FROM mobile_pings)
    WHERE right(listed, 2) IN ('-a', '-b')
    GROUP BY client_id, experiment
    HAVING count(DISTINCT listed) = 1
        AND min(day) + 13 <= (SELECT max(submission_date_s3) FROM core_pings)
),
measured AS (
    SELECT experiment, branch, ('0x' || md5(client_id)[:8])::BIGINT % 20 AS bucket,
        unnest(['active_days', 'sessions', 'durations']) AS metric,
        unnest([count(*), sum(sessions), sum(durations)]) AS amount
    FROM enrolled JOIN mobile_clients_daily USING (client_id)
    WHERE submission_date - start BETWEEN 0 AND 13
    GROUP BY experiment, branch, client_id
),
errors AS (
    SELECT experiment, metric,
        CASE WHEN count(effect) = 20 THEN sqrt(19 * var_pop(effect)) END AS standard_error
    FROM (
        SELECT experiment, metric,
            avg(amount) FILTER (branch = 'b' AND bucket <> left_out)
                - avg(amount) FILTER (branch = 'a' AND bucket <> left_out) AS effect
        FROM measured, range(20) buckets(left_out)
        GROUP BY experiment, metric, left_out
    )
    GROUP BY experiment, metric
)
SELECT experiment, metric,
    count(*) FILTER (branch = 'a') AS clients_a, count(*) FILTER (branch = 'b') AS clients_b,
    avg(amount) FILTER (branch = 'a') AS mean_a, avg(amount) FILTER (branch = 'b') AS mean_b,
    mean_b - mean_a AS effect, standard_error
FROM measured JOIN errors USING (experiment, metric)
GROUP BY experiment, metric, standard_error
HAVING clients_a > 0 AND clients_b > 0
