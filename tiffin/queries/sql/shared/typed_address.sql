SELECT @integer(addressid) AS address_id, @integer(customerid) AS customer_id_fk, flatno AS flat_no,
       houseno AS house_no, floor, building, landmark, locality, city, state, pincode, coordinates,
       primaryflag AS primary_flag, addresstype AS address_type,
       @time(createddate, 'T', 0) AS created_date, @time(modifieddate, 'T', 0) AS modified_date,
       @audit_columns(), @tie_rank(modified_date) AS tie_rank,
       address_id IS NOT NULL AND (customerid IS NULL) = (customer_id_fk IS NULL) AS is_valid
FROM @with_source_text(raw_address)
