SELECT 'location' AS entity, * FROM raw_location
UNION ALL BY NAME SELECT 'restaurant' AS entity, * FROM raw_restaurant
UNION ALL BY NAME SELECT 'customer' AS entity, * FROM raw_customer
UNION ALL BY NAME SELECT 'address' AS entity, * FROM raw_address
UNION ALL BY NAME SELECT 'menu' AS entity, * FROM raw_menu
UNION ALL BY NAME SELECT 'agent' AS entity, * FROM raw_agent
UNION ALL BY NAME SELECT 'delivery' AS entity, * FROM raw_delivery
