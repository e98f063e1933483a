-- uses: order_moves, exported_rows
WITH RECURSIVE marked AS (
    SELECT *, coalesce(ts < max(ts) OVER (ORDER BY seq), false) AS is_late
    FROM (SELECT DISTINCT seq, ts, kind, target_id, new_status, payment_method AS method FROM order_commands)
), commands AS (
    SELECT run, entity, id, order_id, m.*, row_number() OVER (PARTITION BY run, entity, id ORDER BY ts, seq) AS turn
    FROM marked m
    JOIN (VALUES (1), (2)) AS runs (run) ON run = 2 OR NOT is_late
    JOIN exported_rows ON target_id = if(entity = 'bill', order_id, id) AND (entity != 'bill' OR is_oldest)
        AND entity =
            MAP {'order_status': 'order', 'ticket_status': 'ticket', 'pay': 'bill', 'cancel_bill': 'bill'}[kind]
), walk (run, entity, id, turn, allowed, old_status, status) AS (
    SELECT unnest([1, 2]), entity, id, 0::BIGINT, false, '', status FROM exported_rows
    UNION ALL
    SELECT w.run, w.entity, w.id, c.turn,
        coalesce(CASE kind
            WHEN 'order_status' THEN m.target IS NOT NULL
            WHEN 'ticket_status' THEN new_status = 'DELIVERED_TO_SERVICE' OR w.status || '>' || new_status
                IN ('NEW>ACCEPTED', 'ACCEPTED>IN_PROGRESS', 'IN_PROGRESS>READY')
            WHEN 'pay' THEN method IN ('cash', 'card', 'upi') AND w.status != 'PAID'
            ELSE true
        END, false) AS may,
        w.status,
        CASE WHEN NOT may THEN w.status WHEN kind = 'pay' THEN 'PAID' WHEN kind = 'cancel_bill' THEN 'CANCELLED'
            ELSE new_status END
    FROM walk w
    JOIN commands c ON c.run = w.run AND c.entity = w.entity AND c.id = w.id AND c.turn = w.turn + 1
    LEFT JOIN order_moves m ON m.origin = w.status AND m.target = c.new_status
), messages AS (
    SELECT run, seq, if(kind = 'pay', 'bill.paid', 'order.status_updated') AS event_type, is_late, ts AS event_time,
        order_id, if(kind = 'pay', NULL, old_status) AS old_status, if(kind = 'pay', NULL, status) AS new_status,
        if(kind = 'pay', method, NULL) AS payment_method
    FROM commands JOIN walk USING (run, entity, id, turn)
    WHERE allowed AND kind != 'cancel_bill'
)
SELECT seq, CASE WHEN count(*) OVER both_runs = 2 THEN 'CORRECT' WHEN run = 2 THEN 'ADD' ELSE 'WITHDRAW' END AS action,
    * EXCLUDE (run, seq)
FROM messages
WINDOW both_runs AS (PARTITION BY seq)
QUALIFY run = max(run) OVER both_runs AND (action != 'CORRECT' OR count(DISTINCT old_status) OVER both_runs = 2)
