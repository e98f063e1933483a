WITH RECURSIVE commands AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) AS turn,
        kind = 'pay' AND coalesce(method, '') NOT IN ('cash', 'card', 'upi') AS bad_method
    FROM (
        SELECT DISTINCT seq, ts, kind, target_id AS order_id, payment_method AS method FROM order_commands
        WHERE kind IN ('pay', 'cancel_bill')
    )
), walk (order_id, bill_id, turn, allowed, status, payment_method, paid_at) AS (
    SELECT order_id, id, 0::BIGINT, false, status, payment_method, paid_at FROM bills
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at, id) = 1
    UNION ALL
    SELECT w.order_id, w.bill_id, c.turn, NOT bad_method AND NOT (kind = 'pay' AND w.status = 'PAID') AS may,
        CASE WHEN NOT may THEN w.status WHEN kind = 'pay' THEN 'PAID' ELSE 'CANCELLED' END,
        if(may AND kind = 'pay', method, w.payment_method), if(may AND kind = 'pay', ts, w.paid_at)
    FROM walk w JOIN commands c ON c.order_id = w.order_id AND c.turn = w.turn + 1
)
SELECT seq, order_id, bill_id,
    CASE
        WHEN bad_method THEN 'INVALID_METHOD'
        WHEN bill_id IS NULL THEN 'NOT_FOUND'
        WHEN NOT allowed THEN 'ALREADY_PAID'
        ELSE 'OK'
    END AS verdict,
    status, payment_method, paid_at
FROM commands LEFT JOIN walk USING (order_id, turn)
