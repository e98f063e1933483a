-- uses: order_requests, requested_lines
SELECT seq, order_id,
    CASE
        WHEN user_id IS NULL OR restaurant_id IS NULL OR line_items IS NULL
            OR seq IN (SELECT seq FROM requested_lines WHERE food_id IS NULL OR quantity IS NULL)
            THEN 'BAD_REQUEST'
        WHEN len(line_items) = 0 THEN 'EMPTY_ITEMS'
        WHEN seq IN (SELECT seq FROM requested_lines WHERE quantity < 1) THEN 'BAD_QUANTITY'
        ELSE 'OK'
    END AS verdict
FROM order_requests
