-- uses: well_formed_events
WITH deliveries AS (
    SELECT topic, received_at::DATE AS day, epoch_us(received_at) - epoch_us(event_time) AS delay,
        m.payload IS NOT NULL AND seq > min(seq) OVER (PARTITION BY topic, m.payload) AS is_repeat
    FROM event_log m LEFT JOIN well_formed_events USING (seq)
)
SELECT topic, day, count(*) AS messages, count(*) FILTER (delay IS NULL) AS unusable,
    count(*) FILTER (is_repeat) AS redelivered, count(*) FILTER (delay > 3600000000) AS late,
    floor(max(delay) * 0.000001)::BIGINT AS max_delay_seconds
FROM deliveries
GROUP BY ALL
