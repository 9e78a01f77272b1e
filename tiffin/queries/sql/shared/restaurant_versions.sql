WITH images AS (
    SELECT *, struct_pack(name, cuisine_type, pricing_for_two, restaurant_phone, operating_hours, location_id_fk,
                          active_flag, open_status, locality, restaurant_address, latitude, longitude) AS image
    FROM merged_restaurant)
@versions(images, restaurant_id, image)
