-- uses: generate_bills
SELECT * FROM generate_bills WHERE order_id NOT IN (SELECT order_id FROM bills)
