WITH repaired AS (
    SELECT * REPLACE (@number(repaired_price, 10, 2) AS price),
           menu_id IS NOT NULL AND restaurant_id_fk IS NOT NULL AND item_name IS NOT NULL AND description IS NOT NULL
           AND @number(repaired_price, 10, 2) IS NOT NULL AS is_valid_now
    FROM (SELECT *, translate(price_text, ',₹', '') AS repaired_price FROM menu_with_text)),
ranked AS (
    SELECT *, struct_pack(restaurant_id_fk, item_name, description, price, category, availability, item_type) AS image,
           row_number() OVER (PARTITION BY menu_id, is_valid_now ORDER BY _copy_data_ts DESC, tie_rank DESC) AS place
    FROM repaired),
held AS (SELECT menu_id, arg_min(image, place) AS held_image FROM ranked WHERE is_valid GROUP BY menu_id)
SELECT menuid, price, _stg_file_name, _copy_data_ts,
       CASE WHEN NOT is_valid_now THEN 'STILL_INVALID' WHEN place > 1 THEN 'SUPERSEDED'
            WHEN held_image IS NULL THEN 'INSERTED' ELSE 'UPDATED' END AS outcome,
       is_valid_now AND place = 1 AND image IS DISTINCT FROM held_image AS version_opened
FROM ranked LEFT JOIN held USING (menu_id)
WHERE NOT is_valid
