WITH u AS (
    SELECT metric, series, instance, le, ts, max(value) AS value, epoch_us(ts) AS t
    FROM metric_samples GROUP BY metric, series, instance, le, ts
),
s AS (
    SELECT *, lead(t) OVER (PARTITION BY metric, series, instance, le ORDER BY t) AS next_t FROM u
    WHERE metric IN ('min_message_latency_seconds', 'max_message_latency_seconds', 'stddev_message_latency_seconds')
),
x AS (
    SELECT metric, value,
           unnest(generate_series(((t + 14999999) // 15000000) * 15000000,
                                  ((least(coalesce(next_t, t + 300000000), t + 300000000) - 1) // 15000000) * 15000000,
                                  15000000)) AS tick
    FROM s
),
y AS (
    SELECT make_timestamp(tick)::TIMESTAMPTZ AS ts, metric, value FROM x
    WHERE tick BETWEEN epoch_us(TIMESTAMPTZ '2026-02-02 00:00:00+00') AND epoch_us(TIMESTAMPTZ '2026-02-09 23:59:59.999999+00')
)
SELECT ts, 'min' AS panel, min(value) AS value FROM y WHERE metric = 'min_message_latency_seconds' GROUP BY ts
UNION ALL SELECT ts, 'max', max(value) FROM y WHERE metric = 'max_message_latency_seconds' GROUP BY ts
UNION ALL SELECT ts, 'stddev', stddev_pop(value) FROM y WHERE metric = 'stddev_message_latency_seconds' GROUP BY ts
