WITH u AS (
    SELECT metric, series, instance, le, ts, max(value) AS value, epoch_us(ts) AS t
    FROM metric_samples GROUP BY metric, series, instance, le, ts
)
SELECT metric, series, instance, le, ts, value FROM u
QUALIFY row_number() OVER (PARTITION BY metric, series, instance, le ORDER BY ts DESC) = 1
