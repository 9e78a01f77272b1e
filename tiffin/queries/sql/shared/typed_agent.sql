SELECT @integer(deliveryagentid) AS delivery_agent_id, name, phone, vehicletype AS vehicle_type,
       @integer(locationid) AS location_id_fk, status, gender, @number(raw.rating, 4, 2) AS rating,
       @iso_time(createddate) AS created_dt, @iso_time(modifieddate) AS modified_dt,
       @audit_columns(), @tie_rank(modified_dt) AS tie_rank, raw.rating AS rating_text,
       delivery_agent_id IS NOT NULL AND name || phone || vehicletype IS NOT NULL
       AND location_id_fk IS NOT NULL AS is_valid
FROM @with_source_text(raw_agent)
