SELECT _copy_data_ts AS batch_ts, floor(date_diff('microsecond', modified_date, _copy_data_ts) / 1e6)::BIGINT AS seconds
FROM typed_delivery WHERE is_valid AND modified_date IS NOT NULL
