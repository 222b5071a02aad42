-- Text of a value; of one that is not UTF-8, each bad byte reads as U+FFFD.
WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", trim(coalesce(try(decode(value)), replace(replace(replace(regexp_replace(value::VARCHAR, '\\x[89A-F][0-9A-F]', chr(65533), 'g'), '\x09', chr(9)), '\x22', '"'), '\x27', '''')), ' ') AS line
    FROM topic_records WHERE topic = 'syslog'
),
h AS (
    SELECT "partition", "offset", regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 1) AS token, regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 2) AS hostname,
           regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 3) AS text
    FROM rec WHERE line IS NOT NULL
),
t AS (
    SELECT *, try_strptime(token, '%Y-%m-%dT%H:%M:%S%z') AS event_time, regexp_extract(text, '^([^:\[\]\s\x0B]+)(?:\[([0-9]+)\])?:(?: |$)', 1) AS program,
           regexp_extract(text, '^([^:\[\]\s\x0B]+)(?:\[([0-9]+)\])?:(?: |$)', 2) AS pid
    FROM h WHERE regexp_full_match(token, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
)
SELECT "partition", "offset", event_time::TIMESTAMP AS event_time, hostname, nullif(program, '') AS program, nullif(pid, '') AS pid,
       trim(CASE WHEN program = '' THEN text ELSE substring(text, instr(text, ':') + 1) END, ' ') AS message
FROM t WHERE event_time IS NOT NULL
