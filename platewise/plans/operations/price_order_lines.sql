-- uses: requested_lines
SELECT seq, line_no, order_id, food_id, quantity, name AS food_name, description AS food_description,
    price AS unit_price, is_available,
    try_cast(price::DECIMAL(38, 2) * quantity AS DECIMAL(10, 2)) AS subtotal
FROM requested_lines LEFT JOIN foods ON id = food_id
