WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value,
           try(decode(value)) AS line
    FROM topic_records WHERE topic = 'syslog'
),
p AS (
    SELECT regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 1) AS r_time, regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 2) AS r_host,
           regexp_extract(line, '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 3) AS r_text,
           regexp_extract(trim(line, ' '), '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 1) AS t_time, regexp_extract(trim(line, ' '), '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 2) AS t_host,
           regexp_extract(trim(line, ' '), '^([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^ \t\n\x0B\f\r]+)(?:[ \t\n\x0B\f\r]+([^\n\r\x{85}\x{2028}\x{2029}]+))?)?', 3) AS t_text,
           string_split(line, ' ')[1] AS s_time,
           string_split(line, ' ')[2] AS s_host,
           CASE WHEN string_split(line, ' ')[2] IS NULL THEN NULL
                ELSE trim(substring(line, length(string_split(line, ' ')[1]) + length(string_split(line, ' ')[2]) + 2),
                          E' \t\r\n') END AS s_text, NOT contains(line, ',') AS s_kept
    FROM rec WHERE line IS NOT NULL
)
SELECT 'regex' AS parser, count(*) AS records, count(*) AS kept,
       count(*) FILTER (WHERE coalesce(r_time, '') = '') AS empty_time,
       count(*) FILTER (WHERE coalesce(r_host, '') = '') AS empty_host,
       count(*) FILTER (WHERE coalesce(r_text, '') = '') AS empty_text FROM p
UNION ALL
SELECT 'trim_regex', count(*), count(*), count(*) FILTER (WHERE coalesce(t_time, '') = ''),
       count(*) FILTER (WHERE coalesce(t_host, '') = ''), count(*) FILTER (WHERE coalesce(t_text, '') = '') FROM p
UNION ALL
SELECT 'split', count(*), count(*) FILTER (WHERE s_kept),
       count(*) FILTER (WHERE s_kept AND coalesce(s_time, '') = ''),
       count(*) FILTER (WHERE s_kept AND coalesce(s_host, '') = ''),
       count(*) FILTER (WHERE s_kept AND coalesce(s_text, '') = '') FROM p
