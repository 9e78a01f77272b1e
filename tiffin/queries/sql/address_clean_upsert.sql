SELECT * FROM current_address
