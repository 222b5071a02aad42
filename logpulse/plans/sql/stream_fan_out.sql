WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value,
           try(decode(value)) AS line
    FROM topic_records WHERE topic = 'syslog'
),
p AS (
    SELECT "partition", "offset", regexp_extract(trim(line, ' '), '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 1) AS a,
           regexp_extract(trim(line, ' '), '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 2) AS b, regexp_extract(trim(line, ' '), '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 3) AS c
    FROM rec
)
SELECT "partition", "offset", '{' || concat_ws(',', '"TIMESTAMP":' || to_json(a), '"HOSTNAME":' || to_json(b),
                           '"MESSAGE":' || to_json(c)) || '}' AS value FROM p
