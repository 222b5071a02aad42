WITH q AS (
    SELECT doc_id, replace(substring(trim(content, ' '), 2, length(trim(content, ' ')) - 2), '""', '"') AS event
    FROM stored_logs
    WHERE length(trim(content, ' ')) >= 2 AND starts_with(trim(content, ' '), '"') AND ends_with(trim(content, ' '), '"')
),
f AS (
    SELECT doc_id, event, string_split(event, chr(9)) AS parts,
           CASE WHEN CASE WHEN json_valid(event) THEN json_type(event) = 'OBJECT' END THEN 'json'
                WHEN len(string_split(event, chr(9))) = 11 THEN 'tabs' END AS form
    FROM q
),
v AS (
    SELECT doc_id, form,
           CASE form WHEN 'json' THEN json_extract_string(event, ['$.EventTime', '$.EventID', '$.SourceName', '$.Severity', '$.Hostname', '$.Message'])
                     ELSE [parts[1], parts[2], parts[3], parts[6], parts[7], parts[10]] END AS f
    FROM f WHERE form IS NOT NULL
)
SELECT doc_id, form, f[1] AS event_time, CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS event_id,
       f[3] AS provider, f[4] AS severity, f[5] AS computer, f[6] AS message
FROM v
