WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", try(decode(value)) AS line
    FROM topic_records WHERE topic = 'SyslogProcessed'
),
chk AS (
    SELECT "partition", "offset", line,
           coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS valid
    FROM rec
)
SELECT "partition", "offset", json_extract_string(line, '$.TIMESTAMP') AS "TIMESTAMP",
       json_extract_string(line, '$.HOSTNAME') AS "HOSTNAME", json_extract_string(line, '$.MESSAGE') AS "MESSAGE"
FROM chk WHERE valid
