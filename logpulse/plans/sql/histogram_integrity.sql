WITH u AS (
    SELECT metric, series, instance, le, ts, max(value) AS value, epoch_us(ts) AS t
    FROM metric_samples GROUP BY metric, series, instance, le, ts
),
h AS (SELECT * FROM u WHERE metric IN ('message_processing_latency_seconds_bucket', 'message_processing_latency_seconds_count')),
b AS (
    SELECT series, instance, ts, le, value,
           max(value) OVER (PARTITION BY series, instance, ts ORDER BY le
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top_before
    FROM h WHERE metric = 'message_processing_latency_seconds_bucket' AND le IS NOT NULL
),
s AS (
    SELECT k.series, k.instance, k.ts,
           (SELECT bool_or(value < top_before) FROM b WHERE b.series = k.series AND b.instance = k.instance AND b.ts = k.ts) AS decreasing,
           (SELECT count(DISTINCT le) FROM b WHERE b.series = k.series AND b.instance = k.instance AND b.ts = k.ts
              AND le IN (0.1, 0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0, 'inf'::DOUBLE)) AS present,
           (SELECT max(value) FROM h WHERE h.series = k.series AND h.instance = k.instance AND h.ts = k.ts
              AND h.metric = 'message_processing_latency_seconds_count') AS count_value,
           (SELECT max(value) FROM b WHERE b.series = k.series AND b.instance = k.instance AND b.ts = k.ts
              AND b.le = 'inf'::DOUBLE) AS inf_value
    FROM (SELECT DISTINCT series, instance, ts FROM h) k
)
SELECT series, instance, ts, 'decreasing' AS problem FROM s WHERE coalesce(decreasing, false)
UNION ALL SELECT series, instance, ts, 'missing_bucket' FROM s WHERE present < 10
UNION ALL SELECT series, instance, ts, 'count_mismatch' FROM s WHERE count_value <> inf_value
