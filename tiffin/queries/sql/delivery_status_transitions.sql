SELECT _copy_data_ts AS batch_ts, coalesce(was, '(none)') AS old_status,
       coalesce(delivery_status, '(none)') AS new_status, count(*) AS updates,
       count(*) FILTER (modified_date < was_modified) AS backdated
FROM (SELECT *, lag(delivery_status) OVER history AS was, lag(modified_date) OVER history AS was_modified
      FROM merged_delivery
      WINDOW history AS (PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk ORDER BY _copy_data_ts)
      QUALIFY row_number() OVER history > 1)
GROUP BY ALL
