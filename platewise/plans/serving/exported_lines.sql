-- What an order's overview needs of its items.
SELECT order_id, created_at, line_no, id, food_name FROM order_items
