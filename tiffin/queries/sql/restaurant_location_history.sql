WITH moments AS (SELECT _copy_data_ts AS moment FROM raw_restaurant UNION SELECT _copy_data_ts FROM raw_location),
standing AS (
    SELECT restaurant_id, moment, location_id_fk FROM merged_restaurant JOIN moments ON _copy_data_ts <= moment
    QUALIFY row_number() OVER (PARTITION BY restaurant_id, moment ORDER BY _copy_data_ts DESC) = 1),
described AS (
    SELECT restaurant_id, moment, struct_pack(location_id_fk, city, state_code, city_tier, zip_code) AS place
    FROM standing LEFT JOIN merged_location ON location_id = location_id_fk AND _copy_data_ts <= moment
    QUALIFY row_number() OVER (PARTITION BY restaurant_id, moment ORDER BY _copy_data_ts DESC) = 1)
SELECT restaurant_id, moment AS valid_from, lead(moment) OVER (PARTITION BY restaurant_id ORDER BY moment) AS valid_to,
       unnest(place)
FROM (SELECT * FROM described
      QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY restaurant_id ORDER BY moment))
