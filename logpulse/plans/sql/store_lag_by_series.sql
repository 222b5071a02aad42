WITH l AS (
    SELECT series, epoch_us(stored_at) - epoch_us(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S%z')) AS lag_us
    FROM stored_logs
    WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
)
SELECT series, count(*) AS docs, sum(lag_us) / count(*) / 1e6 AS mean_lag_s,
       quantile_cont(lag_us, 0.5) / 1e6 AS median_lag_s, quantile_cont(lag_us, 0.99) / 1e6 AS p99_lag_s,
       max(lag_us) / 1e6 AS max_lag_s
FROM l WHERE lag_us IS NOT NULL GROUP BY series
