@last_merged(merged_menu, menu_id)
