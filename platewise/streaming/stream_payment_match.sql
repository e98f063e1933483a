-- uses: placed_orders, payments
SELECT o.order_id, restaurant_id, placed_at, paid_at IS NOT NULL AS paid_in_time, bill_id, payment_method,
    paid_at
FROM placed_orders o
LEFT JOIN payments p
    ON p.order_id = o.order_id AND paid_at BETWEEN placed_at AND placed_at + INTERVAL 7200 SECOND
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY paid_at, p.event_id) = 1
