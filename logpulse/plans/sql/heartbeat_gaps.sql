WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value,
           try(decode(value)) AS line
    FROM topic_records WHERE topic = 'syslog'
),
b AS (
    SELECT "partition", "offset", "timestamp", regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 2) AS hostname
    FROM rec WHERE rtrim(regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 3), ' ') = '-- MARK --'
),
p AS (
    SELECT hostname, "timestamp",
           lag("timestamp") OVER (PARTITION BY hostname ORDER BY "timestamp", "partition", "offset") AS prev_ts
    FROM b
)
SELECT hostname, prev_ts AS gap_start, "timestamp" AS gap_end FROM p
WHERE epoch_us("timestamp") - epoch_us(prev_ts) > 1200000000
