SELECT * FROM $1 QUALIFY _copy_data_ts = max(_copy_data_ts) OVER (PARTITION BY $2)
