SELECT doc_id, regexp_extract(content, 'unique id ([^ \t\n\x0B\f\r]+)', 1) AS probe_id,
       make_timestamp(round(try_cast(nullif(regexp_extract(content, ' - sent at ([^ \t\n\x0B\f\r]+)', 1), '') AS DECIMAL(24, 6))
                            * 1000000)::BIGINT)::TIMESTAMPTZ AS claimed_sent_at
FROM stored_logs
WHERE starts_with(regexp_extract(content, 'unique id ([^ \t\n\x0B\f\r]+)', 1), 'test-id-')
