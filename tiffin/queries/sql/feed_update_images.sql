SELECT DISTINCT * FROM menu_feed WHERE is_update
