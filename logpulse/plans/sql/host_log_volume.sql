-- Text of a value; of one that is not UTF-8, each bad byte reads as U+FFFD.
WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value,
           coalesce(try(decode(value)), replace(regexp_replace(value::VARCHAR, '\\x[89A-F][0-9A-F]', chr(65533), 'g'), '\x09', chr(9))) AS line
    FROM topic_records WHERE topic = 'syslog'
)
SELECT regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 2) AS hostname, date_trunc('hour', "timestamp") AS hour,
       count(*) AS lines, sum(octet_length(value) + 1) AS bytes, max(octet_length(value))::INTEGER AS max_line_bytes
FROM rec WHERE value IS NOT NULL GROUP BY 1, 2
