WITH sightings AS (
    SELECT series, regexp_extract(content, 'unique id ([^ \t\n\x0B\f\r]+)', 1) AS probe_id, stored_at
    FROM stored_logs
    WHERE stored_at IS NOT NULL AND regexp_extract(content, 'unique id ([^ \t\n\x0B\f\r]+)', 1) <> ''
),
outcomes AS (
    SELECT p.probe_id, p.series, p.sent_at,
           min(s.stored_at) FILTER (WHERE s.stored_at >= p.sent_at
                                      AND s.stored_at <= p.sent_at + INTERVAL 10 SECOND) AS observed_at,
           min(s.stored_at) FILTER (WHERE s.stored_at > p.sent_at + INTERVAL 10 SECOND) AS first_late_at,
           count(s.stored_at) AS sightings
    FROM probes p LEFT JOIN sightings s ON s.series = p.series AND s.probe_id = p.probe_id
    GROUP BY p.probe_id, p.series, p.sent_at
),
o AS (
    SELECT *, epoch_us(observed_at) - epoch_us(sent_at) AS latency_us FROM outcomes
),
load AS (
    SELECT series, time_bucket(INTERVAL 15 MINUTE, "timestamp") AS interval_start, sum(octet_length(value) + 1) / (900 * 1024.0) AS kb
    FROM (SELECT DISTINCT ON (series, "partition", "offset") * FROM pipeline_records) WHERE value IS NOT NULL GROUP BY 1, 2
),
sent AS (
    SELECT series, time_bucket(INTERVAL 15 MINUTE, sent_at) AS interval_start, count(*) AS sent, count(latency_us) AS found,
           avg(latency_us) / 1e6 AS mean_s, median(latency_us) / 1e6 AS median_s, min(latency_us) / 1e6 AS min_s, max(latency_us) / 1e6 AS max_s
    FROM o GROUP BY 1, 2
)
SELECT series, interval_start, coalesce(kb, 0) AS load_kb_s, sent, found, mean_s, median_s, min_s, max_s
FROM sent LEFT JOIN load USING (series, interval_start)
