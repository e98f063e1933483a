-- uses: ordering_rows AS stored_rows, ordering_lines AS stored_lines, customer_orders
SELECT * FROM customer_orders
