-- A blob cast to text shows bytes other than printable ASCII as \xHH, white space included.
WITH rec AS (
    SELECT DISTINCT ON (series, "partition", "offset") series, "partition", "offset", "timestamp" AS broker_at,
           regexp_extract(CAST(value AS VARCHAR), '^(?: |\\x0[9A-D])*(.*?)(?: |\\x0[9A-D]|$)', 1) AS header
    FROM pipeline_records
),
stored AS (
    SELECT series, "partition", "offset", min(stored_at) AS stored_at
    FROM stored_logs JOIN document_sources USING (doc_id) GROUP BY ALL
),
timed AS (
    SELECT series, broker_at, stored_at, try_strptime(header, '%Y-%m-%dT%H:%M:%S%z') AS header_at
    FROM rec JOIN stored USING (series, "partition", "offset")
    WHERE regexp_full_match(header, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') AND stored_at IS NOT NULL
),
lags AS (
    SELECT series, 'header_to_broker' AS stage, epoch_us(broker_at) - epoch_us(header_at) AS us FROM timed WHERE header_at IS NOT NULL
    UNION ALL
    SELECT series, 'broker_to_store', epoch_us(stored_at) - epoch_us(broker_at) FROM timed WHERE header_at IS NOT NULL
)
SELECT series, stage, count(*) AS records, avg(us) / 1e6 AS mean_s, median(us) / 1e6 AS median_s, min(us) / 1e6 AS min_s, max(us) / 1e6 AS max_s
FROM lags GROUP BY 1, 2
