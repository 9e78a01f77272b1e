SELECT customerid AS customer_id, name, mobile, email, loginbyusing AS login_by_using, gender,
       @date(raw.dob) AS dob, @date(raw.anniversary) AS anniversary, preferences,
       @time(createddate, 'T', 6) AS created_dt, @time(modifieddate, 'T', 6) AS modified_dt,
       @audit_columns(), @tie_rank(modified_dt) AS tie_rank, createddate, modifieddate,
       customerid IS NOT NULL AND name IS NOT NULL
       AND (greatest(length(name), length(email)) > 100 OR length(mobile) > 15 OR length(loginbyusing) > 50
            OR length(gender) > 10) IS NOT TRUE AS is_valid
FROM @with_source_text(raw_customer)
