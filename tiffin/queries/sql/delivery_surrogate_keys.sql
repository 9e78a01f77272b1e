SELECT row_number() OVER (ORDER BY first_batch_ts, delivery_id, order_id_fk, delivery_agent_id_fk) AS delivery_sk, *
FROM (SELECT delivery_id, order_id_fk, delivery_agent_id_fk, min(_copy_data_ts) AS first_batch_ts
      FROM merged_delivery GROUP BY ALL)
