-- The first well-formed generation of each bill.
-- uses: well_formed_events
SELECT body ->> '$.bill_id' AS bill_id, event_id, body ->> '$.order_id' AS order_id,
    body ->> '$.user_id' AS user_id, body ->> '$.restaurant_id' AS restaurant_id,
    try_cast(body ->> '$.subtotal' AS DECIMAL(10, 2)) AS subtotal,
    try_cast(body ->> '$.tax_amount' AS DECIMAL(10, 2)) AS tax_amount,
    try_cast(body ->> '$.discount_amount' AS DECIMAL(10, 2)) AS discount_amount,
    try_cast(body ->> '$.total_amount' AS DECIMAL(10, 2)) AS total_amount, event_time AS generated_at
FROM well_formed_events
WHERE event_type = 'bill.generated'
QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY seq) = 1
