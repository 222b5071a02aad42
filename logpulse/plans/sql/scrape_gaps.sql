WITH i AS (SELECT DISTINCT series, instance, ts FROM metric_samples),
p AS (SELECT *, lag(ts) OVER (PARTITION BY series, instance ORDER BY ts) AS prev FROM i)
SELECT series, instance, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_s
FROM p WHERE (epoch_us(ts) - epoch_us(prev)) / 1e6 > 22.5
