WITH RECURSIVE commands AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY ts, seq) AS turn
    FROM (
        SELECT DISTINCT seq, ts, target_id AS ticket_id, coalesce(new_status, '') AS new_status
        FROM order_commands WHERE kind = 'ticket_status'
    )
), walk (ticket_id, order_id, turn, allowed, status_before, status_after) AS (
    SELECT id, order_id, 0::BIGINT, false, '', status FROM kitchen_tickets
    UNION ALL
    SELECT w.ticket_id, w.order_id, c.turn,
        new_status = 'DELIVERED_TO_SERVICE' OR [w.status_after, new_status]
            IN (['NEW', 'ACCEPTED'], ['ACCEPTED', 'IN_PROGRESS'], ['IN_PROGRESS', 'READY']) AS may,
        w.status_after, if(may, new_status, w.status_after)
    FROM walk w JOIN commands c ON c.ticket_id = w.ticket_id AND c.turn = w.turn + 1
)
SELECT seq, ticket_id, order_id,
    CASE
        WHEN new_status NOT IN ('NEW', 'ACCEPTED', 'IN_PROGRESS', 'READY', 'DELIVERED_TO_SERVICE')
            THEN 'INVALID_STATUS'
        WHEN order_id IS NULL THEN 'NOT_FOUND'
        WHEN NOT allowed THEN 'INVALID_TRANSITION'
        ELSE 'OK'
    END AS verdict,
    status_before, status_after
FROM commands LEFT JOIN walk USING (ticket_id, turn)
