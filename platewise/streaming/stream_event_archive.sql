SELECT topic, received_at::DATE AS day, count(*) AS message_count, count(msg_key) AS keyed_count,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, min(seq) AS first_seq, max(seq) AS last_seq
FROM event_log
GROUP BY ALL
