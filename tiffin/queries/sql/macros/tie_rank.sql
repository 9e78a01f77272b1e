dense_rank() OVER (ORDER BY $1 NULLS FIRST, _stg_file_load_ts, _stg_file_name, source_text, _stg_file_md5)
