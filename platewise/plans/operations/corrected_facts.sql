-- uses: placed_orders, status_updates, status_events, generated_bills, payments, settle_bills
WITH versions (entity, id, is_update, changed_at, event_id, status, payment_method) AS (
    SELECT 'order', order_id, false, placed_at, event_id, 'PENDING', NULL::VARCHAR FROM placed_orders
    UNION ALL
    SELECT 'order', order_id, true, event_time, event_id, new_status, NULL FROM status_updates
    UNION ALL
    SELECT 'order', msg_key, true, event_time, payload ->> 'event_id', new_status, NULL FROM status_events
    UNION ALL
    SELECT 'bill', bill_id, false, generated_at, event_id, 'PENDING', '' FROM generated_bills
    UNION ALL
    SELECT 'bill', bill_id, true, event_time, event_id, 'PAID', payment_method FROM payments
    UNION ALL
    SELECT 'bill', bill_id, true, paid_at, derived_id(['event:bill.paid', bill_id, seq::VARCHAR]), status,
        payment_method
    FROM settle_bills WHERE verdict = 'OK' AND status = 'PAID'
)
SELECT DISTINCT ON (entity, id) entity, id, status, payment_method, changed_at AS updated_at,
    count(*) OVER (PARTITION BY entity, id) AS version_count
FROM versions
QUALIFY bool_or(NOT is_update) OVER (PARTITION BY entity, id)
ORDER BY entity, id, is_update DESC, changed_at DESC, event_id DESC
