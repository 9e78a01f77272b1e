SELECT delivery_id, order_id_fk, delivery_agent_id_fk, customer_address_id_fk, delivery_status, created_date,
       vehicle_type, status AS agent_status, rating AS agent_rating, city, pincode, address_type
FROM current_delivery
LEFT JOIN agent_versions AS agent ON delivery_agent_id = delivery_agent_id_fk
    AND agent.eff_start_date <= created_date AND created_date < coalesce(agent.eff_end_date, 'infinity')
LEFT JOIN address_versions AS address ON address_id = customer_address_id_fk
    AND address.eff_start_date <= created_date AND created_date < coalesce(address.eff_end_date, 'infinity')
