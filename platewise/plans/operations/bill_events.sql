-- uses: well_formed_events
WITH owed AS (
    SELECT id AS bill_id, 'bill.generated' AS event_type, order_id, total_amount,
        NULL::VARCHAR AS payment_method, generated_at AS event_time,
        to_json({
            bill_id: id, order_id: order_id, restaurant_id: restaurant_id, user_id: user_id,
            subtotal: subtotal::VARCHAR, tax_amount: tax_amount::VARCHAR,
            discount_amount: discount_amount::VARCHAR, total_amount: total_amount::VARCHAR
        }) AS data
    FROM bills
    UNION ALL
    SELECT id, 'bill.paid', order_id, total_amount, coalesce(payment_method, 'cash') AS method,
        coalesce(paid_at, updated_at) AS paid,
        to_json({
            bill_id: id, order_id: order_id, restaurant_id: restaurant_id, user_id: user_id,
            total_amount: total_amount::VARCHAR, payment_method: method, paid_at: rfc_3339(paid)
        })
    FROM bills WHERE status = 'PAID'
), logged AS (
    SELECT body ->> '$.bill_id' AS bill_id, event_type FROM well_formed_events
)
SELECT * EXCLUDE (data),
    to_json({
        event_id: derived_id(['event', event_type, bill_id]), event_type: event_type,
        timestamp: rfc_3339(event_time), data: data
    })::VARCHAR AS payload
FROM owed ANTI JOIN logged USING (bill_id, event_type)
