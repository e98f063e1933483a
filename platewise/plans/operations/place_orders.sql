-- uses: order_requests, validate_order_requests, price_order_lines
WITH checked AS (
    SELECT seq, ts, order_id, count(line_no)::INTEGER AS lines,
        try_cast(sum(subtotal) AS DECIMAL(10, 2)) AS total,
        CASE
            WHEN verdict IN ('BAD_REQUEST', 'EMPTY_ITEMS') THEN verdict
            WHEN bool_or(unit_price IS NULL) THEN 'FOOD_NOT_FOUND'
            WHEN count(DISTINCT food_id) < lines THEN 'DUPLICATE_FOOD'
            WHEN bool_or(NOT is_available) THEN 'FOOD_UNAVAILABLE'
            WHEN verdict = 'BAD_QUANTITY' THEN verdict
            WHEN bool_or(subtotal IS NULL) OR total IS NULL THEN 'AMOUNT_OVERFLOW'
        END AS fault
    FROM order_requests
    JOIN validate_order_requests USING (seq, order_id)
    LEFT JOIN price_order_lines USING (seq, order_id)
    GROUP BY seq, ts, order_id, verdict
), judged AS (
    SELECT *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN order_id IN (SELECT id FROM food_orders)
                OR row_number() OVER (PARTITION BY order_id, fault ORDER BY ts, seq) > 1
                    THEN 'DUPLICATE_ORDER'
            ELSE 'OK'
        END AS verdict
    FROM checked
)
SELECT seq, order_id, verdict, if(verdict = 'OK', lines, NULL) AS line_count,
    if(verdict = 'OK', total, NULL) AS total_amount
FROM judged
