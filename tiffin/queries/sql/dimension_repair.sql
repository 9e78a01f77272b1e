WITH trusted AS (
    SELECT menu_id, eff_start_date AS _copy_data_ts,
           struct_pack(restaurant_id_fk, item_name, description, price, category, availability, item_type) AS image
    FROM stored_menu_dim
    QUALIFY row_number() OVER (
        PARTITION BY menu_id, eff_start_date
        ORDER BY restaurant_id_fk DESC, item_name DESC NULLS LAST, description DESC NULLS LAST, price DESC NULLS LAST,
                 category DESC NULLS LAST, availability DESC NULLS LAST, item_type DESC NULLS LAST) = 1)
@versions(trusted, menu_id, image)
