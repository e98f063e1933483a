-- uses: accepted_catalog_changes
WITH fields AS (
    SELECT seq, if(entity = 'restaurant', 'restaurant.', 'menu.' || entity || '_') || op || 'd' AS event_type,
        if(entity = 'restaurant', target_id, restaurant_id) AS msg_key, ts AS event_time,
        if(entity = 'restaurant' AND op = 'create', owner_id, NULL) AS owner_id,
        CASE WHEN entity = 'category' THEN target_id WHEN entity = 'food' AND op != 'delete' THEN category_id
        END AS category_id,
        if(entity = 'food', target_id, NULL) AS food_id, if(op != 'delete', name, NULL) AS name,
        if(entity = 'food' AND op != 'delete', price, NULL) AS price
    FROM accepted_catalog_changes
    WHERE NOT (entity = 'restaurant' AND op = 'delete')
)
-- Patching an empty object leaves out the null fields.
SELECT *, json_merge_patch('{}', to_json({
    event_type: event_type, restaurant_id: msg_key, owner_id: owner_id, food_id: food_id,
    category_id: category_id, name: name, price: price::VARCHAR, timestamp: rfc_3339(event_time)
}))::VARCHAR AS payload
FROM fields
