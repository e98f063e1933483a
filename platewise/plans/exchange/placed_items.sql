-- The lines of each placed order.
-- uses: placed_orders
SELECT order_id, restaurant_id, placed_at, line_no::INTEGER AS line_no, item ->> '$.food_id' AS food_id,
    item ->> '$.food_name' AS food_name, item ->> '$.food_description' AS food_description,
    (item ->> '$.quantity')::INTEGER AS quantity, (item ->> '$.unit_price')::DECIMAL(10, 2) AS unit_price,
    (item ->> '$.subtotal')::DECIMAL(10, 2) AS subtotal
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS line_no FROM placed_orders)
