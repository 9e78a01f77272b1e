SELECT @integer(locationid) AS location_id, city, state,
       @place_rules(),
       zipcode AS zip_code, activeflag AS active_flag,
       @time(createddate, ' ', 0) AS created_ts, @time(modifieddate, ' ', 0) AS modified_ts,
       @audit_columns(), @tie_rank(modified_ts) AS tie_rank,
       (location_id IS NOT NULL AND length(city) <= 100 AND state IN (SELECT name FROM states WHERE code IS NOT NULL)
        AND length(zipcode) <= 10 AND length(activeflag) <= 10 AND created_ts IS NOT NULL
        AND (modifieddate IS NULL) = (modified_ts IS NULL)) IS TRUE AS is_valid
FROM @with_source_text(raw_location)
