-- uses: latest_orders
SELECT status, count(*) AS order_count,
    (row_number() OVER (ORDER BY count(*) DESC, status))::INTEGER AS position
FROM latest_orders
GROUP BY status
