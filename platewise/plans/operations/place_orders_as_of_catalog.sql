-- uses: lines_priced_as_of AS price_order_lines, place_orders
SELECT * FROM place_orders
