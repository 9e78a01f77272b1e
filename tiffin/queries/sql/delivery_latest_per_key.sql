SELECT * EXCLUDE (tie_rank, is_valid), count(*) OVER same_key AS row_count
FROM typed_delivery WHERE is_valid
WINDOW same_key AS (PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk)
QUALIFY row_number() OVER (same_key ORDER BY modified_date DESC NULLS LAST, _copy_data_ts DESC, tie_rank DESC) = 1
