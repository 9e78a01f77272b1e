@merged(typed_menu, menu_id)
