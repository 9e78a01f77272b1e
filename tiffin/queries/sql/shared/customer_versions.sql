WITH images AS (
    SELECT *, struct_pack(name, mobile, email, login_by_using, gender, dob, anniversary, preferences) AS image
    FROM merged_customer)
@versions(images, customer_id, image)
