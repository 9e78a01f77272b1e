SELECT address_id, city, state, @place_rules() FROM current_address
