WITH u AS (
    SELECT metric, series, instance, le, ts, max(value) AS value, epoch_us(ts) AS t
    FROM metric_samples GROUP BY metric, series, instance, le, ts
),
c AS (
    SELECT *, CASE WHEN value < lag(value) OVER (PARTITION BY metric, series, instance, le ORDER BY t)
                   THEN lag(value) OVER (PARTITION BY metric, series, instance, le ORDER BY t) ELSE 0 END AS reset
    FROM u WHERE regexp_matches(metric, '(_total|_bucket|_sum|_count)$') AND metric = 'message_processing_latency_seconds_bucket'
),
w AS (
    SELECT *, count(*) OVER r AS n, first_value(value) OVER r AS first_v, min(t) OVER r AS t_first,
           sum(reset) OVER r - first_value(reset) OVER r AS resets
    FROM c
    WINDOW r AS (PARTITION BY metric, series, instance, le ORDER BY t RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW)
),
d AS (
    SELECT *, value - first_v + resets AS delta, (t - t_first) / 1e6 AS covered,
           (t - t_first) / 1e6 / (n - 1) AS gap, (t_first - (t - 300000000)) / 1e6 AS head0
    FROM w WHERE n >= 2
),
e AS (
    SELECT *, CASE WHEN delta > 0 THEN least(head0, covered * first_v / delta) ELSE head0 END AS head1 FROM d
),
rates AS (
    SELECT metric, series, instance, le, ts,
           delta * (covered + CASE WHEN head1 >= 1.1 * gap THEN gap / 2 ELSE head1 END
                    + CASE WHEN 0 >= 1.1 * gap THEN gap / 2 ELSE 0 END) / covered / 300 AS rate
    FROM e
),
b AS (
    SELECT series, instance, ts, le, rate,
           coalesce(lag(le) OVER g, 0) AS lower, coalesce(lag(rate) OVER g, 0) AS below,
           max(rate) FILTER (WHERE le = 'inf'::DOUBLE) OVER (PARTITION BY series, instance, ts) AS total,
           max(le) FILTER (WHERE le <> 'inf'::DOUBLE) OVER (PARTITION BY series, instance, ts) AS top
    FROM rates WHERE le IS NOT NULL WINDOW g AS (PARTITION BY series, instance, ts ORDER BY le)
),
q AS (SELECT *, q.q, q.q * total AS rnk FROM b, (VALUES (0.5), (0.95), (0.99)) q(q) WHERE total IS NOT NULL),
hit AS (
    SELECT * FROM q WHERE rate >= rnk
    QUALIFY row_number() OVER (PARTITION BY series, instance, ts, q ORDER BY le) = 1
),
groups AS (SELECT DISTINCT series, instance, ts, q, total FROM q)
SELECT g.series, g.instance, g.ts, g.q::DOUBLE AS q,
       CASE WHEN g.total = 0 THEN NULL
            WHEN h.le = 'inf'::DOUBLE THEN h.top
            ELSE h.lower + (h.le - h.lower) * (h.rnk - h.below) / (h.rate - h.below) END AS value
FROM groups g LEFT JOIN hit h USING (series, instance, ts, q)
