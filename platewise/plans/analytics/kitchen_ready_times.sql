-- uses: order_fulfilment_facts
WITH sorted AS (
    SELECT restaurant_id, count(*) AS n,
        list_sort(list((epoch_us(ready_at) - epoch_us(placed_at)) // 1000000)) AS waits
    FROM order_fulfilment_facts WHERE ready_at >= placed_at GROUP BY restaurant_id
)
SELECT restaurant_id, n AS ready_orders, waits[(n + 1) // 2] AS p50_seconds,
    waits[(9 * n + 9) // 10] AS p90_seconds, waits[n] AS max_seconds
FROM sorted
