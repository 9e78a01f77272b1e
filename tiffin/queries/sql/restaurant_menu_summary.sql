SELECT restaurant_id, name, count(menu_id) AS item_count, count(*) FILTER (availability) AS available_items,
       count(DISTINCT category) AS categories, min(price) AS min_price, median(price::DOUBLE) AS median_price,
       max(price) AS max_price
FROM current_restaurant LEFT JOIN current_menu ON restaurant_id_fk = restaurant_id GROUP BY ALL
