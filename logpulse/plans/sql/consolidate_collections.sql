WITH d AS (
    SELECT l.*, s."partition", s."offset", CASE WHEN s.doc_id IS NULL THEN l.doc_id END AS own
    FROM stored_logs l LEFT JOIN document_sources s USING (doc_id)
)
SELECT doc_id, series, "partition", "offset", "timestamp", hostname, content, stored_at, copies FROM (
    SELECT *, count(*) OVER (PARTITION BY series, "partition", "offset", own) AS copies,
           row_number() OVER (PARTITION BY series, "partition", "offset", own ORDER BY stored_at NULLS LAST, doc_id) AS place
    FROM d)
WHERE place = 1
