-- What an order's overview needs of the exported items and of those that accepted requests add.
-- uses: order_requests, place_orders, price_order_lines
SELECT order_id, created_at, line_no, id, food_name FROM order_items
UNION ALL
SELECT order_id, ts, line_no, derived_id(['order item', order_id, line_no::VARCHAR]), food_name
FROM place_orders JOIN order_requests USING (seq, order_id) JOIN price_order_lines USING (seq, order_id)
WHERE verdict = 'OK'
