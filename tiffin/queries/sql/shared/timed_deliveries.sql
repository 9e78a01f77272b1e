SELECT delivery_id, order_id_fk, delivery_agent_id_fk,
       TRY_CAST(split_part(estimated_time, ' ', 1) AS INTEGER) AS estimated_minutes,
       date_diff('microsecond', created_date, delivery_date) / 6e7 AS actual_minutes,
       created_date < TIMESTAMP '2024-03-05' AS is_training
FROM current_delivery
WHERE delivery_status = 'Delivered' AND estimated_time SIMILAR TO '[0-9]{1,3} mins'
AND actual_minutes > 0 AND actual_minutes <= 240
