WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value,
           try(decode(value)) AS line
    FROM topic_records WHERE topic = 'syslog'
),
h AS (
    SELECT regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 2) AS hostname, "timestamp",
           CASE WHEN regexp_full_match(regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 1), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
                THEN try_strptime(regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 1), '%Y-%m-%dT%H:%M:%S%z') END AS header_at
    FROM rec
),
l AS (SELECT hostname, (epoch_us("timestamp") - epoch_us(header_at)) / 1e6 AS lag FROM h WHERE header_at IS NOT NULL)
SELECT hostname, count(*) AS lines, min(lag) AS min_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 60) AS late_lines
FROM l GROUP BY hostname
