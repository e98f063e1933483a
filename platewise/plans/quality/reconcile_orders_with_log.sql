-- uses: latest_orders
SELECT coalesce(t.id, l.order_id) AS order_id,
    CASE
        WHEN l.order_id IS NULL THEN 'ONLY_TABLE'
        WHEN t.id IS NULL THEN 'ONLY_LOG'
        WHEN t.total_amount != l.total_amount THEN 'AMOUNT_DIFFERS'
        WHEN t.status = l.status OR t.status = 'PLACED' AND l.status = 'PENDING' THEN 'MATCH'
        ELSE 'STATUS_DIFFERS'
    END AS verdict,
    t.status AS table_status, l.status AS log_status, t.total_amount AS table_amount,
    l.total_amount AS log_amount
FROM food_orders t FULL JOIN latest_orders l ON l.order_id = t.id
