SELECT as_of, menu_id, restaurant_id_fk, item_name, description, price, category, availability, item_type,
       eff_start_date, count(*) OVER (PARTITION BY as_of, menu_id) AS covering_rows
FROM stored_menu_dim
JOIN (VALUES (TIMESTAMP '2024-01-01'), (TIMESTAMP '2024-02-01'), (TIMESTAMP '2024-03-01')) AS moments (as_of)
ON eff_start_date <= as_of AND (eff_end_date IS NULL OR eff_end_date > as_of)
