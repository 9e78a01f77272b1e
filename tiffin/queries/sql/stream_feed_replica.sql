SELECT menu_id, restaurant_id_fk, item_name, description, price, category, availability, item_type, commit_ts, change_id
FROM menu_feed WHERE change_action = 'INSERT' OR change_action = 'DELETE' AND NOT is_update
QUALIFY row_number() OVER (PARTITION BY menu_id ORDER BY commit_ts DESC, change_id DESC) = 1
AND change_action = 'INSERT'
