SELECT * EXCLUDE (createddate, modifieddate) FROM (@merged(typed_customer, customer_id))
