SELECT entity, file_name, file_md5, loaded_at, first_value(file_name) OVER copies AS original_file_name,
       first_value(loaded_at) OVER copies AS original_loaded_at, row_count
FROM file_loads
WINDOW copies AS (PARTITION BY entity, file_md5 ORDER BY loaded_at, file_name)
QUALIFY row_number() OVER copies > 1
