-- uses: order_lifecycle, ticket_lifecycle
WITH moves AS (
    SELECT seq, 'order' AS source, id, order_id, restaurant_id, status_before, status_after
    FROM order_lifecycle JOIN food_orders ON id = order_id WHERE verdict = 'OK'
    UNION ALL
    SELECT seq, 'ticket', id, t.order_id, restaurant_id, status_before, status_after
    FROM ticket_lifecycle JOIN kitchen_tickets t ON id = ticket_id WHERE verdict = 'OK'
)
SELECT seq, source, order_id AS msg_key, restaurant_id, status_before AS old_status,
    status_after AS new_status, ts AS event_time,
    to_json({
        event_id: derived_id(['event:order.status_updated', id, seq::VARCHAR]),
        event_type: 'order.status_updated', timestamp: rfc_3339(ts),
        data: {
            order_id: order_id, restaurant_id: restaurant_id, old_status: status_before,
            new_status: status_after, updated_at: rfc_3339(ts)
        }
    })::VARCHAR AS payload
FROM moves JOIN (SELECT DISTINCT seq, ts FROM order_commands) USING (seq)
