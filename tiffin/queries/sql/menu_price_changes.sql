SELECT menu_id, _copy_data_ts AS changed_at, restaurant_id_fk, old_price, price AS new_price,
       (price - old_price)::DOUBLE / nullif(old_price, 0)::DOUBLE AS change_ratio,
       lag(_copy_data_ts) OVER (PARTITION BY menu_id ORDER BY _copy_data_ts) AS old_price_since
FROM (SELECT *, lag(price) OVER (PARTITION BY menu_id ORDER BY _copy_data_ts) AS old_price
      FROM merged_menu QUALIFY price IS DISTINCT FROM old_price)
QUALIFY old_price_since IS NOT NULL
