SELECT * FROM current_delivery
