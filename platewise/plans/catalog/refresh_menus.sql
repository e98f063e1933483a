-- uses: accepted_catalog_changes, changed_catalog, apply_restaurant_changes AS restaurants
-- uses: apply_category_changes AS food_categories, apply_food_changes AS foods, build_menus
SELECT *, restaurant_id IN (
    SELECT if(entity = 'restaurant', target_id, restaurant_id) FROM accepted_catalog_changes
) AS rebuilt
FROM build_menus
