SELECT * EXCLUDE (tie_rank, is_valid, createddate, modifieddate)
         REPLACE (@time(createddate, ' ', 0) AS created_dt, @time(modifieddate, ' ', 0) AS modified_dt)
FROM typed_customer WHERE is_valid
