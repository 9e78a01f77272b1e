@merged(typed_restaurant, restaurant_id)
