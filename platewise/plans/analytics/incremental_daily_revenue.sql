-- uses: placed_orders
SELECT restaurant_id, placed_at::DATE AS day, count(*) AS total_orders,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    count(*) FILTER (received_at >= TIMESTAMPTZ '2025-01-01 00:00:00Z') AS second_load_orders
FROM placed_orders JOIN event_log USING (seq)
GROUP BY ALL
