SELECT received_at::DATE AS day, transport, count(*) AS messages,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, count(DISTINCT sender) AS senders
FROM wire_messages GROUP BY 1, 2
