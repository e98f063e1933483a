-- uses: path_lookups, order_lines
WITH judged AS (
    SELECT seq, wanted,
        CASE
            WHEN asker IS NULL THEN 'UNAUTHORIZED'
            WHEN id IS NULL THEN 'NOT_FOUND'
            WHEN asker != user_id THEN 'FORBIDDEN'
            ELSE 'OK'
        END AS outcome
    FROM path_lookups LEFT JOIN food_orders ON id = wanted
    WHERE kind = 'call' AND http_method = 'GET' AND route = '/api/orders/'
)
SELECT seq, coalesce(position, 0)::INTEGER AS position, wanted AS order_id, outcome, status, total_amount,
    food_name, quantity, subtotal
FROM judged
LEFT JOIN food_orders ON id = if(outcome = 'OK', wanted, NULL)
LEFT JOIN order_lines l ON l.order_id = id
