-- Every order, ticket and bill after both command logs, with the number of commands that it accepted and refused.
-- uses: order_requests, requested_lines, place_orders, order_moves
WITH RECURSIVE placed AS (
    SELECT order_id, user_id, restaurant_id, total_amount, ts AS created_at, ts AS updated_at, seq AS placed_by,
        try_cast(total_amount + round(total_amount * 0.10, 2) AS DECIMAL(10, 2)) AS with_tax,
        bool_and(quantity < 2147483648 AND regexp_full_match(
            concat_ws(' ', order_id, user_id, restaurant_id, food_id, ''),
            '([0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12} ){4}'
        )) AS is_well_formed
    FROM place_orders JOIN order_requests USING (seq, order_id) JOIN requested_lines USING (seq, order_id, ts)
    WHERE verdict = 'OK'
    GROUP BY seq, ts, order_id, user_id, restaurant_id, total_amount
), subjects AS (
    SELECT *, row_number() OVER (PARTITION BY entity, order_id ORDER BY created_at, id) = 1 AS is_oldest
    FROM (
        SELECT 'order' AS entity, id AS order_id, * FROM food_orders
        UNION ALL BY NAME
        SELECT 'ticket' AS entity, * FROM kitchen_tickets
        UNION ALL BY NAME
        SELECT 'bill' AS entity, * FROM bills
        UNION ALL BY NAME
        SELECT 'order' AS entity, order_id AS id, 'PLACED' AS status, * FROM placed
        UNION ALL BY NAME
        SELECT 'ticket' AS entity, derived_id(['ticket', order_id]) AS id, 'NEW' AS status, * EXCLUDE (total_amount)
        FROM placed WHERE is_well_formed AND order_id NOT IN (SELECT order_id FROM kitchen_tickets)
        UNION ALL BY NAME
        SELECT 'bill' AS entity, derived_id(['bill', order_id]) AS id, 'PENDING' AS status,
            * REPLACE (with_tax AS total_amount)
        FROM placed WHERE is_well_formed AND with_tax IS NOT NULL AND order_id NOT IN (SELECT order_id FROM bills)
    )
), requests AS (
    SELECT *,
        MAP {'order_status': 'order', 'ticket_status': 'ticket', 'pay': 'bill', 'cancel_bill': 'bill'}[kind] AS entity
    FROM (
        SELECT 1 AS log, seq, ts, kind, target_id, new_status, payment_method AS method FROM order_commands
        UNION
        SELECT 2, seq, ts, kind, order_id, new_status, payment_method FROM followup_commands
    )
), commands AS (
    SELECT s.entity, id, ts, kind, new_status, method,
        row_number() OVER (PARTITION BY s.entity, id ORDER BY ts, log, seq) AS turn
    FROM (
        SELECT *, id AS name, true AS by_ticket_id FROM subjects
        UNION ALL
        SELECT *, order_id, false FROM subjects WHERE is_oldest
    ) s
    JOIN requests r ON r.entity = s.entity AND target_id = name AND by_ticket_id = (log = 1 AND r.entity = 'ticket')
    WHERE placed_by IS NULL OR (ts, log, seq) > (created_at, 1, placed_by)
), walk (entity, id, turn, allowed, status, payment_method, paid_at, updated_at) AS (
    SELECT entity, id, 0::BIGINT, false, status, payment_method, paid_at, updated_at FROM subjects
    UNION ALL
    SELECT w.entity, w.id, c.turn,
        coalesce(CASE kind
            WHEN 'order_status' THEN m.target IS NOT NULL
            WHEN 'ticket_status' THEN new_status = 'DELIVERED_TO_SERVICE' OR w.status || '>' || new_status
                IN ('NEW>ACCEPTED', 'ACCEPTED>IN_PROGRESS', 'IN_PROGRESS>READY')
            WHEN 'pay' THEN method IN ('cash', 'card', 'upi') AND w.status != 'PAID'
            ELSE true
        END, false) AS may,
        CASE WHEN NOT may THEN w.status WHEN kind = 'pay' THEN 'PAID' WHEN kind = 'cancel_bill' THEN 'CANCELLED'
            ELSE new_status END,
        if(may AND kind = 'pay', method, w.payment_method), if(may AND kind = 'pay', ts, w.paid_at),
        if(may, ts, w.updated_at)
    FROM walk w
    JOIN commands c ON c.entity = w.entity AND c.id = w.id AND c.turn = w.turn + 1
    LEFT JOIN order_moves m ON m.origin = w.status AND m.target = c.new_status
)
SELECT entity, id, order_id, user_id, restaurant_id, total_amount, created_at, is_oldest,
    placed_by IS NOT NULL AS is_new, w.status, w.payment_method, w.paid_at, w.updated_at,
    count(*) FILTER (allowed) OVER whole AS accepted, count(*) FILTER (NOT allowed) OVER whole - 1 AS refused
FROM walk w JOIN subjects USING (entity, id)
WINDOW whole AS (PARTITION BY entity, id)
QUALIFY turn = max(turn) OVER whole
