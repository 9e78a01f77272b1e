SELECT * FROM current_menu
