SELECT entity, count(is_pending) AS table_rows, count(*) FILTER (is_pending) AS pending_rows,
       count(DISTINCT _copy_data_ts) FILTER (is_pending) AS pending_batches,
       count(DISTINCT _stg_file_name) FILTER (is_pending) AS pending_files,
       min(_copy_data_ts) FILTER (is_pending) AS oldest_pending_ts
FROM (SELECT unnest(['location', 'restaurant', 'customer', 'address', 'menu', 'agent', 'delivery']) AS entity)
LEFT JOIN (SELECT *, _copy_data_ts > TIMESTAMP '2024-03-03 12:00:00' AS is_pending FROM all_raw) USING (entity)
GROUP BY entity
