SELECT @integer(restaurantid) AS restaurant_id, name, cuisinetype AS cuisine_type,
       @number(pricing_for_2, 10, 2) AS pricing_for_two, restaurant_phone, operatinghours AS operating_hours,
       @integer(locationid) AS location_id_fk, activeflag AS active_flag, openstatus AS open_status, locality,
       restaurant_address, @number(raw.latitude, 9, 6) AS latitude, @number(raw.longitude, 9, 6) AS longitude,
       @time(createddate, ' ', 9) AS created_dt, @time(modifieddate, ' ', 9) AS modified_dt,
       @audit_columns(), @tie_rank(modified_dt) AS tie_rank,
       restaurant_id IS NOT NULL AND name IS NOT NULL
       AND (greatest(length(name), length(operatinghours), length(locality)) > 100 OR length(restaurant_phone) > 15
            OR greatest(length(activeflag), length(openstatus)) > 10) IS NOT TRUE AS is_valid
FROM @with_source_text(raw_restaurant)
