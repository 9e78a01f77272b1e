SELECT $1 AS entity, CAST($3 AS VARCHAR) AS business_key, _copy_data_ts, _stg_file_name, is_valid FROM $2
