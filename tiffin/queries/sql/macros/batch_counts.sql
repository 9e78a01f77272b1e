SELECT $1 AS entity, _copy_data_ts AS batch_ts, count(*) AS source_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(DISTINCT $3) FILTER (is_valid) AS merged, count(DISTINCT $3) FILTER (is_valid AND is_first) AS inserted
FROM (SELECT *, _copy_data_ts = min(_copy_data_ts) OVER (PARTITION BY $3, is_valid) AS is_first FROM $2)
GROUP BY ALL
