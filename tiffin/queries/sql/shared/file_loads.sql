SELECT entity, _stg_file_name AS file_name, _stg_file_md5 AS file_md5, _copy_data_ts AS loaded_at,
       max(_stg_file_load_ts) AS file_modified_at, count(*) AS row_count
FROM all_raw GROUP BY ALL
