WITH good_rows AS (
    SELECT * FROM typed_address
    QUALIFY 2 * count(*) FILTER (state SIMILAR TO '[0-9]{6}' AND coalesce(pincode, '') NOT SIMILAR TO '[0-9]{6}')
                OVER (PARTITION BY _stg_file_name) <= count(*) OVER (PARTITION BY _stg_file_name))
SELECT * REPLACE (first_value(customer_id_fk) OVER (PARTITION BY address_id ORDER BY _copy_data_ts) AS customer_id_fk)
FROM (@merged(good_rows, address_id))
QUALIFY _copy_data_ts = max(_copy_data_ts) OVER (PARTITION BY address_id)
