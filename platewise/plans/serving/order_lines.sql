SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY created_at, line_no, id) AS position,
    id AS item_id, food_id, food_name, quantity, unit_price, subtotal
FROM order_items
