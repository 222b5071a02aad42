WITH u AS (
    SELECT metric, series, instance, le, ts, max(value) AS value, epoch_us(ts) AS t
    FROM metric_samples GROUP BY metric, series, instance, le, ts
),
a AS (
    SELECT series, instance, ts,
           avg(value) OVER (PARTITION BY series, instance, le ORDER BY ts
                            RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW) AS a5,
           avg(value) OVER (PARTITION BY series, instance, le ORDER BY ts
                            RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS a10,
           avg(value) OVER (PARTITION BY series, instance, le ORDER BY ts
                            RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND CURRENT ROW) AS a15
    FROM u WHERE metric = 'latest_message_latency_seconds'
)
SELECT series, instance, ts, 5 AS span_minutes, a5 AS avg_value FROM a
UNION ALL SELECT series, instance, ts, 10, a10 FROM a
UNION ALL SELECT series, instance, ts, 15, a15 FROM a
