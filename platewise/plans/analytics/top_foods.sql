-- uses: placed_items
SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, food_id, food_name))::INTEGER AS position, food_id,
    food_name, sum(quantity)::BIGINT AS total_quantity, sum(subtotal)::DECIMAL(20, 2) AS total_revenue
FROM placed_items
GROUP BY food_id, food_name
QUALIFY position <= 10
