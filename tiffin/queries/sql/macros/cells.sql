SELECT $1 AS entity, _copy_data_ts, field, text FROM $2 UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS('^[a-z]')))
