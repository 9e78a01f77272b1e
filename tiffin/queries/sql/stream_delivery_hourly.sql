SELECT date_trunc('hour', modified_date) AS hour_start, count(*) AS row_count,
       count(*) FILTER (_copy_data_ts > modified_date + INTERVAL 36 HOURS) AS late_rows,
       max(_copy_data_ts) AS last_batch_ts
FROM typed_delivery WHERE is_valid AND modified_date IS NOT NULL GROUP BY ALL
