SELECT * EXCLUDE (tie_rank, is_valid) FROM $1 WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY $2, _copy_data_ts ORDER BY tie_rank DESC) = 1
