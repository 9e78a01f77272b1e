SELECT entity, business_key, _copy_data_ts AS rejected_ts, _stg_file_name AS file_name,
       max(_copy_data_ts) FILTER (is_valid) OVER same_key AS last_valid_ts
FROM (@keyed_rows('location', typed_location, location_id)
      UNION ALL @keyed_rows('restaurant', typed_restaurant, restaurant_id)
      UNION ALL @keyed_rows('customer', typed_customer, customer_id)
      UNION ALL @keyed_rows('address', typed_address, address_id)
      UNION ALL @keyed_rows('menu', typed_menu, menu_id)
      UNION ALL @keyed_rows('agent', typed_agent, delivery_agent_id)
      UNION ALL @keyed_rows('delivery', typed_delivery,
                            delivery_id || '/' || order_id_fk || '/' || delivery_agent_id_fk))
WHERE business_key IS NOT NULL
WINDOW same_key AS (PARTITION BY entity, business_key)
QUALIFY row_number() OVER (same_key ORDER BY _copy_data_ts DESC, is_valid DESC, _stg_file_name DESC) = 1
AND NOT is_valid
