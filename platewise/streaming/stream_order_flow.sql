-- uses: ordering_rows
SELECT entity, is_new, if(is_new, order_id, id) AS row_key, status, total_amount, payment_method, accepted, refused,
    updated_at
FROM ordering_rows
WHERE is_new OR accepted + refused > 0
