-- uses: order_requests, requested_lines, place_orders
WITH accepted AS (
    SELECT restaurant_id, line_count, total_amount, round(total_amount * 0.10, 2) AS tax,
        bool_and(quantity < 2147483648 AND regexp_full_match(
            concat_ws(' ', order_id, user_id, restaurant_id, food_id, ''),
            '([0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12} ){4}'
        )) AS consumed,
        consumed AND abs(total_amount + tax) < 100000000 AS billed
    FROM place_orders JOIN order_requests USING (seq, order_id) JOIN requested_lines USING (seq, order_id)
    WHERE verdict = 'OK'
    GROUP BY seq, restaurant_id, line_count, total_amount
)
SELECT restaurant_id, count(*) AS order_count, count(*) FILTER (consumed) AS ticket_count,
    count(*) FILTER (billed) AS bill_count, sum(if(consumed, line_count, 0))::BIGINT AS item_fact_count,
    sum(if(consumed, total_amount, 0))::DECIMAL(20, 2) AS total_revenue,
    sum(if(billed, tax, 0))::DECIMAL(20, 2) AS total_tax,
    sum(if(billed, total_amount + tax, 0))::DECIMAL(20, 2) AS total_billed
FROM accepted
GROUP BY restaurant_id
