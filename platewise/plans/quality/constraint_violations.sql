WITH cells AS (
    UNPIVOT (
        SELECT 'user_accounts' AS table_name, COLUMNS(*)::VARCHAR FROM user_accounts
        UNION ALL BY NAME SELECT 'restaurants' AS table_name, COLUMNS(*)::VARCHAR FROM restaurants
        UNION ALL BY NAME SELECT 'food_categories' AS table_name, COLUMNS(*)::VARCHAR FROM food_categories
        UNION ALL BY NAME SELECT 'foods' AS table_name, COLUMNS(*)::VARCHAR FROM foods
        UNION ALL BY NAME SELECT 'food_orders' AS table_name, COLUMNS(*)::VARCHAR FROM food_orders
        UNION ALL BY NAME SELECT 'order_items' AS table_name, COLUMNS(*)::VARCHAR FROM order_items
        UNION ALL BY NAME SELECT 'kitchen_tickets' AS table_name, COLUMNS(*)::VARCHAR FROM kitchen_tickets
        UNION ALL BY NAME SELECT 'bills' AS table_name, COLUMNS(*)::VARCHAR FROM bills
    ) ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME column_name VALUE cell
), checked AS (
    SELECT table_name, id, column_name, table_name || '.' || column_name AS qualified,
        CASE
            WHEN column_name IN ('owner_id', 'user_id') THEN cell NOT IN (SELECT id FROM user_accounts)
            WHEN column_name = 'restaurant_id' THEN cell NOT IN (SELECT id FROM restaurants)
            WHEN column_name = 'category_id' THEN cell NOT IN (SELECT id FROM food_categories)
            WHEN column_name = 'food_id' THEN cell NOT IN (SELECT id FROM foods)
            WHEN column_name = 'order_id' THEN cell NOT IN (SELECT id FROM food_orders)
        END AS dangles,
        qualified IN ('user_accounts.email', 'kitchen_tickets.order_id', 'bills.order_id')
            AND count(*) OVER (PARTITION BY table_name, column_name, cell) > 1 AS repeats,
        CASE
            WHEN qualified = 'food_orders.status'
                THEN cell NOT IN ('PLACED', 'ACCEPTED', 'IN_PROGRESS', 'READY', 'COMPLETED', 'CANCELLED')
            WHEN qualified = 'kitchen_tickets.status'
                THEN cell NOT IN ('NEW', 'ACCEPTED', 'IN_PROGRESS', 'READY', 'DELIVERED_TO_SERVICE')
            WHEN qualified = 'bills.status' THEN cell NOT IN ('PENDING', 'PAID', 'CANCELLED')
            WHEN column_name = 'user_role' THEN cell NOT IN ('user', 'rest', 'kitch')
            WHEN column_name = 'payment_method' THEN cell NOT IN ('cash', 'card', 'upi')
            WHEN regexp_matches(column_name, 'amount|price|subtotal') THEN prefix(cell, '-')
            WHEN column_name = 'quantity' THEN try_cast(cell AS BIGINT) < 1
        END AS is_bad,
        CASE
            WHEN column_name IN ('name', 'food_name', 'email') THEN length(cell) > 255
            WHEN column_name = 'phone' THEN length(cell) > 20
        END AS is_long
    FROM cells
)
SELECT table_name, id AS row_id, column_name, rule
FROM (
    SELECT *, unnest(['UNKNOWN_REFERENCE', 'DUPLICATE', 'BAD_VALUE', 'TOO_LONG']) AS rule,
        unnest([dangles, repeats, is_bad, is_long]) AS is_broken
    FROM checked
)
WHERE is_broken
