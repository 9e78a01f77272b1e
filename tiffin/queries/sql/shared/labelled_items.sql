SELECT menu_id, item_name, nullif(current_menu.category, '') AS category,
       coalesce(current_menu.category, '') <> '' AND menu_id IN (
           SELECT menu_id FROM merged_menu WHERE _copy_data_ts = (SELECT min(_copy_data_ts) FROM raw_menu)
       ) AS is_training
FROM current_menu
