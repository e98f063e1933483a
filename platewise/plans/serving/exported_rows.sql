-- The exported orders, tickets and bills in one table, marking the oldest of each kind for its order.
SELECT *, row_number() OVER (PARTITION BY entity, order_id ORDER BY created_at, id) = 1 AS is_oldest
FROM (
    SELECT 'order' AS entity, id AS order_id, * FROM food_orders
    UNION ALL BY NAME
    SELECT 'ticket' AS entity, * FROM kitchen_tickets
    UNION ALL BY NAME
    SELECT 'bill' AS entity, * FROM bills
)
