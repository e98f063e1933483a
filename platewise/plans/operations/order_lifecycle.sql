-- uses: order_moves
WITH RECURSIVE commands AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS turn
    FROM (
        SELECT DISTINCT seq, ts, target_id AS order_id, new_status FROM order_commands
        WHERE kind = 'order_status'
    )
), walk (order_id, turn, verdict, status_before, status_after) AS (
    SELECT id, 0::BIGINT, '', '', status FROM food_orders
    UNION ALL
    SELECT w.order_id, c.turn, if(m.target IS NULL, 'INVALID_TRANSITION', 'OK'), w.status_after,
        coalesce(m.target, w.status_after)
    FROM walk w
    JOIN commands c ON c.order_id = w.order_id AND c.turn = w.turn + 1
    LEFT JOIN order_moves m ON m.origin = w.status_after AND m.target = c.new_status
)
SELECT seq, order_id, coalesce(verdict, 'NOT_FOUND') AS verdict, status_before, status_after
FROM commands LEFT JOIN walk USING (order_id, turn)
