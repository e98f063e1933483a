-- uses: generated_bills, payments
WITH versions AS (
    SELECT bill_id, 1 AS version_no, event_id, 'PENDING' AS status, '' AS payment_method, NULL AS paid_at
    FROM generated_bills
    UNION ALL
    SELECT bill_id, 1 + row_number() OVER (PARTITION BY bill_id ORDER BY event_time, event_id), event_id,
        'PAID', payment_method, paid_at
    FROM payments
)
SELECT bill_id, version_no::INTEGER AS version_no, v.event_id, order_id, user_id, restaurant_id, subtotal,
    tax_amount, discount_amount, total_amount, status, payment_method, generated_at, paid_at
FROM versions v JOIN generated_bills USING (bill_id)
