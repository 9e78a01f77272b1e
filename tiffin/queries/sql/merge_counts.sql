WITH deliveries AS (SELECT *, [delivery_id, order_id_fk, delivery_agent_id_fk] AS delivery_key FROM typed_delivery),
batches AS (
    @batch_counts('location', typed_location, location_id)
    UNION ALL @batch_counts('restaurant', typed_restaurant, restaurant_id)
    UNION ALL @batch_counts('customer', typed_customer, customer_id)
    UNION ALL @batch_counts('address', typed_address, address_id)
    UNION ALL @batch_counts('menu', typed_menu, menu_id)
    UNION ALL @batch_counts('agent', typed_agent, delivery_agent_id)
    UNION ALL @batch_counts('delivery', deliveries, delivery_key))
SELECT entity, batch_ts, source_rows, invalid_rows, source_rows - invalid_rows - merged AS superseded_rows, inserted,
       applied - inserted AS updated, merged - applied AS unchanged
FROM (SELECT *, CASE entity WHEN 'location' THEN (SELECT count(*) FROM applied_location WHERE _copy_data_ts = batch_ts)
                            ELSE merged END AS applied
      FROM batches)
