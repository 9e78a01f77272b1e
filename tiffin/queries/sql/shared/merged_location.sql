@merged(typed_location, location_id)
