WITH images AS (
    SELECT *, struct_pack(name, phone, vehicle_type, location_id_fk, status, gender, rating) AS image
    FROM merged_agent)
@versions(images, delivery_agent_id, image)
