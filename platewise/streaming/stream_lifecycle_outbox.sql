-- uses: status_events, settle_bills, ready_notifications
SELECT seq, message_type, order_id, restaurant_id, event_time, old_status, new_status, bill_id, total_amount,
    payment_method, email, restaurant_name, payload
FROM (
    SELECT *, 'order.status_updated' AS message_type, msg_key AS order_id FROM status_events
    UNION ALL BY NAME
    SELECT seq, 'bill.paid' AS message_type, b.order_id, restaurant_id, s.paid_at AS event_time, bill_id,
        total_amount, s.payment_method,
        to_json({
            event_id: derived_id(['event:bill.paid', bill_id, seq::VARCHAR]), event_type: 'bill.paid',
            timestamp: rfc_3339(ts),
            data: {
                bill_id: bill_id, order_id: b.order_id, restaurant_id: restaurant_id, user_id: user_id,
                total_amount: total_amount::VARCHAR, payment_method: s.payment_method, paid_at: rfc_3339(ts)
            }
        })::VARCHAR AS payload
    FROM settle_bills s
    JOIN (SELECT DISTINCT seq, ts FROM order_commands WHERE kind = 'pay') USING (seq)
    JOIN bills b ON b.id = bill_id
    WHERE verdict = 'OK'
    UNION ALL BY NAME
    SELECT n.*, 'ready_notice' AS message_type, restaurant_id, ready_at AS event_time
    FROM ready_notifications n JOIN kitchen_tickets ON id = ticket_id
)
