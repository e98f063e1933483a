-- uses: latest_orders
SELECT restaurant_id, status, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS total_amount
FROM latest_orders
GROUP BY ALL
