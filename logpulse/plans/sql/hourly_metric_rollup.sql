WITH s AS (
    SELECT metric, series, instance, le, ts, max(value) AS value FROM metric_samples GROUP BY ALL
),
p AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, series, instance, le ORDER BY ts) AS before FROM s
)
SELECT metric, series, instance, le, date_trunc('hour', ts) AS hour, count(*) AS samples, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, arg_max(value, ts) AS last_value,
       CASE WHEN regexp_matches(metric, '(_total|_bucket|_sum|_count)$')
            THEN sum(CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END) END AS increase
FROM p GROUP BY metric, series, instance, le, hour
