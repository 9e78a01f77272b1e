@last_merged(merged_customer, customer_id)
