SELECT * EXCLUDE (tie_rank, is_valid) FROM typed_delivery WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk, _copy_data_ts ORDER BY tie_rank DESC) = 1
