-- uses: placed_orders, status_updates, order_moves
WITH RECURSIVE known AS (
    SELECT id, user_id, restaurant_id, status, total_amount, created_at, updated_at, false AS is_new
    FROM food_orders
    UNION ALL
    SELECT order_id, user_id, restaurant_id, 'PLACED', total_amount, placed_at, placed_at, true
    FROM placed_orders WHERE order_id NOT IN (SELECT id FROM food_orders)
), later AS (
    SELECT id, event_time, new_status,
        row_number() OVER (PARTITION BY id ORDER BY event_time, event_id) AS turn
    FROM status_updates JOIN known ON id = order_id AND event_time > updated_at
), walk (id, turn, status, updated_at) AS (
    SELECT id, 0::BIGINT, status, updated_at FROM known
    UNION ALL
    SELECT w.id, e.turn, coalesce(m.target, w.status), if(m.target IS NULL, w.updated_at, e.event_time)
    FROM walk w
    JOIN later e ON e.id = w.id AND e.turn = w.turn + 1
    LEFT JOIN order_moves m ON m.origin = w.status AND m.target = e.new_status
)
SELECT id, user_id, restaurant_id, w.status, total_amount, created_at, w.updated_at,
    CASE WHEN is_new THEN 'INSERTED' WHEN w.status != k.status THEN 'UPDATED' ELSE 'KEPT' END AS merge_action
FROM known k JOIN walk w USING (id)
QUALIFY turn = max(turn) OVER (PARTITION BY id)
