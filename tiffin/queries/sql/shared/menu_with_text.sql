SELECT @integer(menuid) AS menu_id, @integer(restaurantid) AS restaurant_id_fk, trim(itemname, ' ') AS item_name,
       trim(raw.description, ' ') AS description, @number(raw.price, 10, 2) AS price,
       trim(raw.category, ' ') AS category,
       CASE lower(raw.availability) WHEN 'true' THEN true WHEN 'false' THEN false END AS availability,
       trim(itemtype, ' ') AS item_type, @iso_time(createddate) AS created_dt, @iso_time(modifieddate) AS modified_dt,
       @audit_columns(), @tie_rank(modified_dt) AS tie_rank, menuid, raw.price AS price_text,
       menu_id IS NOT NULL AND restaurant_id_fk IS NOT NULL AND itemname IS NOT NULL AND raw.description IS NOT NULL
       AND @number(raw.price, 10, 2) IS NOT NULL AS is_valid
FROM @with_source_text(raw_menu)
