SELECT delivery_id, order_id_fk, row_number() OVER turns AS agents,
       lag(delivery_agent_id_fk) OVER turns AS previous_agent_id, delivery_agent_id_fk AS final_agent_id,
       delivery_status AS final_status
FROM current_delivery
WINDOW turns AS (PARTITION BY delivery_id, order_id_fk
                 ORDER BY modified_date NULLS FIRST, _copy_data_ts, delivery_agent_id_fk)
QUALIFY agents > 1 AND lead(delivery_agent_id_fk) OVER turns IS NULL
