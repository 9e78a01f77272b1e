WITH images AS (
    SELECT *, struct_pack(city, state, state_code, is_union_territory, capital_city_flag, city_tier, zip_code,
                          active_flag) AS image
    FROM merged_location)
@versions(images, location_id, image)
