-- uses: placed_items
SELECT window_start, (row_number() OVER ranking)::INTEGER AS position, food_id, food_name,
    sum(quantity)::BIGINT AS total_quantity, sum(subtotal)::DECIMAL(20, 2) AS total_revenue
FROM (SELECT *, date_trunc('day', placed_at) - to_days(unnest(range(7))) AS window_start FROM placed_items)
GROUP BY window_start, food_id, food_name
WINDOW ranking AS (PARTITION BY window_start ORDER BY sum(quantity) DESC, food_id, food_name)
QUALIFY position <= 10
