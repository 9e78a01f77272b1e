WITH images AS (
    SELECT *, struct_pack(customer_id_fk := customer_id_fk::VARCHAR, flat_no := flat_no, house_no := house_no,
                          floor := floor, building := building, landmark := landmark, locality := locality,
                          city := city, state := state, pincode := pincode, coordinates := coordinates,
                          primary_flag := primary_flag, address_type := address_type) AS image
    FROM merged_address)
@versions(images, address_id, image)
