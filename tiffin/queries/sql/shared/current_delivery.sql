SELECT * FROM merged_delivery
QUALIFY _copy_data_ts = max(_copy_data_ts) OVER (PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk)
