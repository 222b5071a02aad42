WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value,
           try(decode(value)) AS line
    FROM topic_records WHERE topic = 'syslog'
),
h AS (
    SELECT "partition", "offset", "timestamp", regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 2) AS hostname
    FROM rec WHERE line IS NOT NULL
),
p AS (
    SELECT hostname, "timestamp",
           lag("timestamp") OVER (PARTITION BY hostname ORDER BY "timestamp", "partition", "offset") AS prev_ts
    FROM h
)
SELECT hostname, prev_ts AS silent_from, "timestamp" AS silent_until,
       (epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6 AS silence_s
FROM p WHERE (epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6 > 3600
