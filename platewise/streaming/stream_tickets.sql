-- uses: generate_tickets
SELECT * FROM generate_tickets WHERE order_id NOT IN (SELECT order_id FROM kitchen_tickets)
