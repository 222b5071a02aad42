WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", try(decode(value)) AS line
    FROM topic_records WHERE topic = 'SyslogProcessed'
),
bad AS (
    SELECT *, regexp_replace(line, '^([ \t\r\n]*),', '\1') AS rest, trim(line, ' ') AS text FROM rec
    WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)
),
r AS (
    SELECT *, regexp_extract(text, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 1) AS token,
           CASE WHEN rest <> line AND json_valid(rest) THEN json_type(rest) = 'OBJECT' END AS comma
    FROM bad
),
k AS (
    SELECT *, CASE WHEN comma THEN 'comma'
                   WHEN regexp_full_match(token, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
                        AND try_strptime(token, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL THEN 'line' ELSE 'none' END AS repair
    FROM r
)
SELECT "partition", "offset", repair,
       CASE repair WHEN 'comma' THEN json_extract_string(rest, '$.TIMESTAMP') WHEN 'line' THEN token END AS "TIMESTAMP",
       CASE repair WHEN 'comma' THEN json_extract_string(rest, '$.HOSTNAME') WHEN 'line' THEN regexp_extract(text, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 2) END AS "HOSTNAME",
       CASE repair WHEN 'comma' THEN json_extract_string(rest, '$.MESSAGE') WHEN 'line' THEN regexp_extract(text, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 3) END AS "MESSAGE"
FROM k
