-- uses: order_versions, order_item_facts, bill_versions, payments
SELECT 'order_facts' AS fact_table, order_id AS entity_id, version_no AS row_no, status, total_amount AS amount,
    created_at, NULL::TIMESTAMPTZ AS paid_at, special_instructions AS detail,
    to_json({
        id: order_id, event_id: event_id, status: status, user_id: user_id, restaurant_id: restaurant_id,
        total_amount: total_amount::VARCHAR, delivery_address: delivery_address,
        special_instructions: special_instructions, created_at: rfc_3339(created_at),
        updated_at: rfc_3339(updated_at), is_update: version_no > 1
    })::VARCHAR AS line
FROM order_versions
UNION ALL
SELECT 'order_item_facts', order_id, line_no, NULL, subtotal, created_at, NULL, food_name,
    to_json({
        order_id: order_id, line_no: line_no, id: id, food_id: food_id, food_name: food_name,
        food_description: food_description, quantity: quantity, unit_price: unit_price::VARCHAR,
        subtotal: subtotal::VARCHAR, created_at: rfc_3339(created_at)
    })::VARCHAR
FROM order_item_facts
UNION ALL
SELECT 'bill_facts', bill_id, version_no, status, total_amount, generated_at, paid_at, payment_method,
    to_json({
        id: bill_id, event_id: event_id, order_id: order_id, user_id: user_id, restaurant_id: restaurant_id,
        subtotal: subtotal::VARCHAR, tax_amount: tax_amount::VARCHAR, discount_amount: discount_amount::VARCHAR,
        total_amount: total_amount::VARCHAR, status: status, payment_method: payment_method,
        generated_at: rfc_3339(generated_at), paid_at: rfc_3339(paid_at),
        updated_at: if(version_no > 1, rfc_3339(event_time), rfc_3339(generated_at)),
        is_update: version_no > 1, created_at: rfc_3339(generated_at)
    })::VARCHAR
FROM bill_versions LEFT JOIN (SELECT event_id, event_time FROM payments) USING (event_id)
