@last_merged(merged_address, address_id)
