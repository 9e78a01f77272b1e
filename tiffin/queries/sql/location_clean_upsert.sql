SELECT * REPLACE (first_value(created_ts) OVER (PARTITION BY location_id ORDER BY _copy_data_ts) AS created_ts)
FROM applied_location
QUALIFY _copy_data_ts = max(_copy_data_ts) OVER (PARTITION BY location_id)
