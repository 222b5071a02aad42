SELECT metric, series, instance, le, ts, value FROM metric_samples
WHERE metric = 'latest_message_latency_seconds'
  AND ts BETWEEN (SELECT max(ts) FROM metric_samples WHERE metric = 'latest_message_latency_seconds') - INTERVAL 15 MINUTE
             AND (SELECT max(ts) FROM metric_samples WHERE metric = 'latest_message_latency_seconds')
