WITH steps AS (
    SELECT restaurant_id, unnest([created_at, updated_at]) AS ts, unnest([1, -1]) AS step
    FROM kitchen_tickets WHERE status = 'DELIVERED_TO_SERVICE' AND updated_at > created_at
)
SELECT restaurant_id, count(*) // 2 AS ticket_count, max(load)::BIGINT AS peak_open,
    first(ts ORDER BY load DESC, ts) AS peak_at
FROM (SELECT *, sum(step) OVER (PARTITION BY restaurant_id ORDER BY ts) AS load FROM steps)
GROUP BY restaurant_id
