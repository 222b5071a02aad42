SELECT trim(regexp_replace(content, '[0-9]+', '#', 'g'), ' ') AS kind, count(*) AS documents,
       count(DISTINCT hostname) AS hosts, min(stored_at) AS first_stored_at, max(stored_at) AS last_stored_at
FROM stored_logs WHERE content IS NOT NULL GROUP BY 1
