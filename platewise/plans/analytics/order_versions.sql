-- uses: placed_orders, status_updates
WITH versions AS (
    SELECT order_id, 1 AS version_no, event_id, 'PENDING' AS status, placed_at AS updated_at
    FROM placed_orders
    UNION ALL
    SELECT order_id, 1 + row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id), event_id,
        new_status, event_time
    FROM status_updates
)
SELECT order_id, version_no::INTEGER AS version_no, v.event_id, status, user_id, restaurant_id, total_amount,
    coalesce(delivery_address, '') AS delivery_address,
    coalesce(special_instructions, '') AS special_instructions, placed_at AS created_at, updated_at
FROM versions v JOIN placed_orders USING (order_id)
