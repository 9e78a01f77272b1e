SELECT * FROM merged_delivery
WHERE _copy_data_ts NOT IN (SELECT _copy_data_ts FROM typed_delivery WHERE NOT is_valid)
QUALIFY _copy_data_ts = max(_copy_data_ts) OVER (PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk)
