-- Text of a value; of one that is not UTF-8, each bad byte reads as U+FFFD.
WITH r AS (
    SELECT DISTINCT series, "partition", "offset", value,
           coalesce(try(decode(value)), replace(replace(replace(regexp_replace(value::VARCHAR, '\\x[89A-F][0-9A-F]', chr(65533), 'g'), '\x09', chr(9)), '\x22', '"'), '\x27', '''')) AS line
    FROM pipeline_records WHERE value IS NOT NULL
),
e AS (
    SELECT d.doc_id, d.series, d."timestamp", d.hostname, d.content, p.parser, r.line, r.value,
           CASE WHEN parser = 'trim_regex' THEN trim(line, ' ') ELSE line END AS text, string_split(line, ' ') AS parts
    FROM stored_logs d LEFT JOIN document_sources s USING (doc_id)
    LEFT JOIN r ON r.series = d.series AND r."partition" = s."partition" AND r."offset" = s."offset"
    LEFT JOIN pipelines p ON p.series = d.series
),
f AS (
    SELECT *, CASE WHEN parser = 'split' THEN parts[1] ELSE regexp_extract(text, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 1) END AS et,
           coalesce(CASE WHEN parser = 'split' THEN parts[2] ELSE regexp_extract(text, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 2) END, '') AS eh,
           coalesce(CASE WHEN parser = 'split' THEN
                         CASE WHEN parts[2] IS NOT NULL THEN trim(substring(line, length(parts[1]) + length(parts[2]) + 2), E' \t\r\n') END
                    ELSE regexp_extract(text, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 3) END, '') AS em
    FROM e
),
g AS (
    SELECT *, CASE WHEN parser IS NULL THEN 'no_parser' WHEN value IS NULL THEN 'no_source'
                   WHEN parser = 'split' AND contains(line, ',') THEN 'dropped_line'
                   WHEN coalesce("timestamp", '') <> et OR coalesce(hostname, '') <> eh OR coalesce(content, '') <> em THEN 'altered' END AS problem
    FROM f
)
SELECT doc_id, series, problem, CASE WHEN problem = 'altered' THEN et END AS expected_timestamp,
       CASE WHEN problem = 'altered' THEN eh END AS expected_hostname, CASE WHEN problem = 'altered' THEN em END AS expected_content
FROM g WHERE problem IS NOT NULL
