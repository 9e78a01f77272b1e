_stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
