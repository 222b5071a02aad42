WITH c AS (
    SELECT series, "timestamp", hostname, content, count(*) AS n FROM stored_logs GROUP BY ALL
)
SELECT series, count(*) FILTER (WHERE n >= 2) AS duplicated, sum(n - 1)::BIGINT AS surplus FROM c GROUP BY series
