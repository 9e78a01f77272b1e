SELECT * FROM raw_agent WHERE _copy_data_ts > TIMESTAMP '2024-03-03 12:00:00'
