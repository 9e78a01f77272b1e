WITH images AS (
    SELECT *, struct_pack(restaurant_id_fk, item_name, description, price, category, availability, item_type) AS image
    FROM merged_menu)
@versions(images, menu_id, image)
