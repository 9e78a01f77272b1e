SELECT _copy_data_ts AS batch_ts, delivery_id, order_id_fk, delivery_agent_id_fk, count(*) AS row_count,
       count(DISTINCT (delivery_status, estimated_time, customer_address_id_fk, delivery_date, created_date,
                       modified_date)) AS distinct_rows,
       count(DISTINCT _stg_file_name) AS files, bool_or(first_batch < _copy_data_ts) AS key_known
FROM (SELECT *, min(_copy_data_ts) OVER (PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk) AS first_batch
      FROM typed_delivery WHERE is_valid)
GROUP BY ALL HAVING count(*) > 1
