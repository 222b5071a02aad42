SELECT doc_id FROM stored_logs WHERE regexp_matches(content, 'Failed password')
