-- An address keeps the owner that it was inserted with.
SELECT * REPLACE (first_value(customer_id_fk) OVER (PARTITION BY address_id ORDER BY _copy_data_ts) AS customer_id_fk)
FROM (@merged(typed_address, address_id))
