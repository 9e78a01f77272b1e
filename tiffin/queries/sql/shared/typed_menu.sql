SELECT * EXCLUDE (menuid, price_text) FROM menu_with_text
