-- uses: well_formed_events
SELECT seq, bill_id, id IS NOT NULL AS found, order_id, status, subtotal, tax_amount, discount_amount,
    total_amount, payment_method, paid_at
FROM (SELECT seq, body ->> '$.bill_id' AS bill_id FROM well_formed_events WHERE event_type LIKE 'bill.%')
LEFT JOIN bills ON id = bill_id
