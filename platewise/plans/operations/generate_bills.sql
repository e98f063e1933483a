-- uses: placed_orders
WITH taxed AS (
    SELECT *, round(total_amount * 0.10, 2)::DECIMAL(10, 2) AS tax,
        try_cast(total_amount + tax AS DECIMAL(10, 2)) AS total, total IS NOT NULL AS fits
    FROM placed_orders
)
SELECT order_id, if(fits, derived_id(['bill', order_id]), NULL) AS bill_id, user_id, restaurant_id,
    total_amount AS subtotal, if(fits, tax, NULL) AS tax_amount,
    if(fits, 0, NULL)::DECIMAL(10, 2) AS discount_amount, total AS total_amount,
    if(fits, 'PENDING', 'AMOUNT_OVERFLOW') AS status, event_time AS generated_at
FROM taxed
