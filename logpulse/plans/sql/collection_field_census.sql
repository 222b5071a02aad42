WITH rec AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", try(decode(value)) AS line
    FROM topic_records WHERE topic = 'SyslogProcessed'
),
chk AS (
    SELECT "partition", "offset", line,
           coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS valid
    FROM rec
),
k AS (SELECT DISTINCT "partition", "offset", unnest(json_keys(line)) AS field FROM chk WHERE valid)
SELECT field, count(*) AS documents FROM k GROUP BY field
