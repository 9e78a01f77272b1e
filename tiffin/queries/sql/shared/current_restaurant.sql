@last_merged(merged_restaurant, restaurant_id)
