WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value,
           try(decode(value)) AS line
    FROM topic_records WHERE topic = 'syslog'
),
p AS (
    SELECT "partition", "offset", string_split(line, ' ')[1] AS s_time,
           string_split(line, ' ')[2] AS s_host,
           CASE WHEN string_split(line, ' ')[2] IS NULL THEN NULL
                ELSE trim(substring(line, length(string_split(line, ' ')[1]) + length(string_split(line, ' ')[2]) + 2),
                          E' \t\r\n') END AS s_text
    FROM rec WHERE line IS NULL OR NOT contains(line, ',')
)
SELECT "partition", "offset", '{' || concat_ws(',', '"TIMESTAMP":' || to_json(s_time), '"HOSTNAME":' || to_json(s_host),
                           '"MESSAGE":' || to_json(s_text)) || '}' AS value FROM p
