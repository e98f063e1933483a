-- uses: placed_orders
SELECT restaurant_id, date_trunc('hour', placed_at) AS hour_start, count(*) AS total_orders,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue
FROM placed_orders
GROUP BY ALL
