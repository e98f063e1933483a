-- uses: placed_orders, status_updates, payments
WITH milestones AS (
    SELECT order_id, min(event_time) FILTER (new_status = 'ACCEPTED') AS accepted_at,
        min(event_time) FILTER (new_status = 'READY') AS ready_at,
        min(event_time) FILTER (new_status IN ('COMPLETED', 'DELIVERED_TO_SERVICE')) AS completed_at,
        min(event_time) FILTER (new_status = 'CANCELLED') AS cancelled_at
    FROM status_updates GROUP BY order_id
), paid AS (
    SELECT DISTINCT ON (order_id) order_id, payment_method, paid_at
    FROM payments ORDER BY order_id, event_time DESC, event_id DESC
)
SELECT order_id, restaurant_id, total_amount, placed_at, accepted_at, ready_at, completed_at, cancelled_at,
    if(paid_at IS NULL, 'PENDING', 'PAID') AS payment_status, payment_method, paid_at
FROM placed_orders LEFT JOIN milestones USING (order_id) LEFT JOIN paid USING (order_id)
