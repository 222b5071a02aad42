WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value,
           try(decode(value)) AS line
    FROM topic_records WHERE topic = 'syslog'
)
SELECT "partition", "offset", line AS value FROM rec WHERE contains(line, ',')
