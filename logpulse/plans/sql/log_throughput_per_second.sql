WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value,
           try(decode(value)) AS line
    FROM topic_records WHERE topic = 'syslog'
)
SELECT date_trunc('second', "timestamp") AS window_start, count(*) AS messages,
       sum(octet_length(value) + 1) AS bytes, sum(octet_length(value) + 1)::DOUBLE AS bytes_per_second
FROM rec WHERE value IS NOT NULL GROUP BY 1
