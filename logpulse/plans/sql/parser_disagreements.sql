WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value,
           try(decode(value)) AS line
    FROM topic_records WHERE topic = 'syslog'
),
p AS (
    SELECT "partition", "offset",
           regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 1) AS r_time, regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 2) AS r_host,
           regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 3) AS r_text,
           regexp_extract(trim(line, ' '), '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 1) AS t_time, regexp_extract(trim(line, ' '), '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 2) AS t_host,
           regexp_extract(trim(line, ' '), '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 3) AS t_text,
           string_split(line, ' ')[1] AS s_time,
           string_split(line, ' ')[2] AS s_host,
           CASE WHEN string_split(line, ' ')[2] IS NULL THEN NULL
                ELSE trim(substring(line, length(string_split(line, ' ')[1]) + length(string_split(line, ' ')[2]) + 2),
                          E' \t\r\n') END AS s_text
    FROM rec WHERE value IS NOT NULL
)
SELECT * FROM p
WHERE r_time IS DISTINCT FROM t_time OR r_time IS DISTINCT FROM s_time OR t_time IS DISTINCT FROM s_time
   OR r_host IS DISTINCT FROM t_host OR r_host IS DISTINCT FROM s_host OR t_host IS DISTINCT FROM s_host
   OR r_text IS DISTINCT FROM t_text OR r_text IS DISTINCT FROM s_text OR t_text IS DISTINCT FROM s_text
