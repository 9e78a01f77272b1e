-- The merged rows that get past the guard.
SELECT * FROM merged_location
QUALIFY (city, state, zip_code, active_flag, modified_ts) IS DISTINCT FROM
        lag((city, state, zip_code, active_flag, modified_ts)) OVER (PARTITION BY location_id ORDER BY _copy_data_ts)
