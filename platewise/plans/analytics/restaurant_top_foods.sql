-- uses: placed_items
SELECT restaurant_id, (row_number() OVER ranking)::INTEGER AS position, food_id, food_name,
    sum(quantity)::BIGINT AS total_quantity, sum(subtotal)::DECIMAL(20, 2) AS total_revenue
FROM placed_items
GROUP BY restaurant_id, food_id, food_name
WINDOW ranking AS (PARTITION BY restaurant_id ORDER BY sum(quantity) DESC, food_id, food_name)
QUALIFY position <= 10
