WITH parents AS (
    SELECT 'agent' AS parent, delivery_agent_id AS parent_id, min(_copy_data_ts) AS parent_loaded_ts
    FROM merged_agent GROUP BY ALL
    UNION ALL SELECT 'address', address_id, min(_copy_data_ts) FROM merged_address GROUP BY ALL),
children AS (
    SELECT unnest(['agent', 'address']) AS parent, unnest([delivery_agent_id_fk, customer_address_id_fk]) AS parent_id,
           delivery_id, _copy_data_ts
    FROM typed_delivery WHERE is_valid)
SELECT parent, parent_id, min(_copy_data_ts) AS first_needed_ts, parent_loaded_ts,
       count(DISTINCT delivery_id) FILTER (_copy_data_ts < parent_loaded_ts) AS early_deliveries
FROM children JOIN parents USING (parent, parent_id) GROUP BY ALL HAVING first_needed_ts < parent_loaded_ts
