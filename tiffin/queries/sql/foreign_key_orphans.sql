@orphans('restaurant_location', current_restaurant, location_id_fk, current_location, location_id)
UNION ALL @orphans('agent_location', current_agent, location_id_fk, current_location, location_id)
UNION ALL @orphans('menu_restaurant', current_menu, restaurant_id_fk, current_restaurant, restaurant_id)
UNION ALL @orphans('address_customer', current_address, customer_id_fk, current_customer, customer_id)
UNION ALL @orphans('delivery_agent', current_delivery, delivery_agent_id_fk, current_agent, delivery_agent_id)
UNION ALL @orphans('delivery_address', current_delivery, customer_address_id_fk, current_address, address_id)
