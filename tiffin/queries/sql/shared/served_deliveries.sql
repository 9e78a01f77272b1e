SELECT delivery_date::DATE AS served_on, customer_address_id_fk
FROM current_delivery WHERE delivery_status = 'Delivered' AND delivery_date IS NOT NULL
