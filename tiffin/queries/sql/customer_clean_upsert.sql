SELECT * FROM current_customer
