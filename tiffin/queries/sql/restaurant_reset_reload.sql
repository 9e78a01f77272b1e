SELECT * EXCLUDE (created_dt, modified_dt, @audit_columns(), tie_rank, is_valid),
       TIMESTAMP '2024-03-08 03:00:00' AS eff_start_date, NULL::TIMESTAMP AS eff_end_date, true AS is_current
FROM typed_restaurant WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY tie_rank DESC) = 1
