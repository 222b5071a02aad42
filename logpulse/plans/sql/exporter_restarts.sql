WITH u AS (
    SELECT metric, series, instance, le, ts, max(value) AS value, epoch_us(ts) AS t
    FROM metric_samples GROUP BY metric, series, instance, le, ts
),
p AS (SELECT *, lag(value) OVER (PARTITION BY metric, series, instance, le ORDER BY t) AS prev
      FROM u WHERE metric = 'messages_sent_total')
SELECT series, instance, count(*) AS samples, count(*) FILTER (WHERE value < prev) AS resets
FROM p GROUP BY series, instance
