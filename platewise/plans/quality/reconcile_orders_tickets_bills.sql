SELECT order_id, 'NO_ORDER' AS problem
FROM (SELECT order_id FROM kitchen_tickets UNION SELECT order_id FROM bills EXCEPT SELECT id FROM food_orders)
UNION
SELECT id, 'NO_TICKET' FROM food_orders WHERE id NOT IN (SELECT order_id FROM kitchen_tickets)
UNION
SELECT id, 'MANY_TICKETS' FROM food_orders
WHERE id IN (SELECT order_id FROM kitchen_tickets GROUP BY ALL HAVING count(*) > 1)
UNION
SELECT id, 'NO_BILL' FROM food_orders WHERE id NOT IN (SELECT order_id FROM bills)
UNION
SELECT id, 'ITEMS_TOTAL' FROM food_orders o
WHERE total_amount != (SELECT coalesce(sum(subtotal), 0) FROM order_items WHERE order_id = o.id)
UNION
SELECT o.id, 'BILL_SUBTOTAL' FROM food_orders o JOIN bills b ON b.order_id = o.id
WHERE b.subtotal != o.total_amount
UNION
SELECT o.id, 'CANCELLED_BUT_BILLED' FROM food_orders o JOIN bills b ON b.order_id = o.id
WHERE o.status = 'CANCELLED' AND b.status IN ('PENDING', 'PAID')
UNION
SELECT o.id, 'CANCELLED_BUT_COOKING' FROM food_orders o JOIN kitchen_tickets t ON t.order_id = o.id
WHERE o.status = 'CANCELLED' AND t.status IN ('NEW', 'ACCEPTED', 'IN_PROGRESS')
UNION
SELECT o.id, 'COMPLETED_UNPAID' FROM food_orders o JOIN bills b ON b.order_id = o.id
WHERE o.status = 'COMPLETED' AND b.status = 'PENDING'
