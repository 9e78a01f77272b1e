SELECT @integer(deliveryid) AS delivery_id, @integer(orderid) AS order_id_fk,
       @integer(deliveryagentid) AS delivery_agent_id_fk, deliverystatus AS delivery_status,
       estimatedtime AS estimated_time, @integer(addressid) AS customer_address_id_fk,
       @iso_time(deliverydate) AS delivery_date, @iso_time(createddate) AS created_date,
       @iso_time(modifieddate) AS modified_date,
       @audit_columns(), @tie_rank(modified_date) AS tie_rank,
       delivery_id IS NOT NULL AND order_id_fk IS NOT NULL AND delivery_agent_id_fk IS NOT NULL
       AND customer_address_id_fk IS NOT NULL AND (deliverydate IS NULL) = (delivery_date IS NULL)
       AND (createddate IS NULL) = (created_date IS NULL)
       AND (modifieddate IS NULL) = (modified_date IS NULL) AS is_valid
FROM @with_source_text(raw_delivery)
