-- uses: path_lookups
SELECT seq, wanted AS restaurant_id, id IS NOT NULL AS found, owner_id, name, address, phone, is_active
FROM path_lookups LEFT JOIN restaurants ON id = wanted
WHERE kind = 'call' AND http_method = 'GET' AND route = '/api/restaurants/'
