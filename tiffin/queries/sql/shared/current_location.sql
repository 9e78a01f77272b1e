@last_merged(merged_location, location_id)
