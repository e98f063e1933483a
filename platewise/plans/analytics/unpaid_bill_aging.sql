WITH owed AS (
    SELECT *, (epoch_us(TIMESTAMPTZ '2025-01-15 00:00:00Z') - epoch_us(generated_at)) // 86400000000 AS age
    FROM bills
    WHERE status = 'PENDING' AND order_id NOT IN (SELECT id FROM food_orders WHERE status = 'CANCELLED')
)
SELECT restaurant_id,
    CASE WHEN age >= 90 THEN '90+' WHEN age >= 30 THEN '30-89' WHEN age >= 7 THEN '7-29' ELSE '0-6'
    END AS age_band,
    count(*) AS bill_count, sum(total_amount)::DECIMAL(20, 2) AS amount_owed,
    min(generated_at) AS oldest_generated_at
FROM owed
GROUP BY ALL
