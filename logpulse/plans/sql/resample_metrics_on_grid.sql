WITH u AS (
    SELECT metric, series, instance, le, ts, max(value) AS value, epoch_us(ts) AS t
    FROM metric_samples GROUP BY metric, series, instance, le, ts
),
n AS (SELECT *, lead(t) OVER (PARTITION BY metric, series, instance, le ORDER BY t) AS next_t FROM u),
g AS (
    SELECT metric, series, instance, le, value,
           unnest(generate_series(((t + 14999999) // 15000000) * 15000000,
                                  (coalesce(next_t - 1, t) // 15000000) * 15000000, 15000000)) AS tick
    FROM n
)
SELECT metric, series, instance, le, make_timestamp(tick)::TIMESTAMPTZ AS ts, value FROM g
