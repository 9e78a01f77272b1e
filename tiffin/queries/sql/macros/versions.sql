SELECT $2, unnest($3), _copy_data_ts AS eff_start_date,
       lead(_copy_data_ts) OVER (PARTITION BY $2 ORDER BY _copy_data_ts) AS eff_end_date,
       eff_end_date IS NULL AS is_current
FROM (SELECT * FROM $1 QUALIFY $3 IS DISTINCT FROM lag($3) OVER (PARTITION BY $2 ORDER BY _copy_data_ts))
