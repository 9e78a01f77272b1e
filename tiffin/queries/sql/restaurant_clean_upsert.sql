SELECT * EXCLUDE (inserted_at) REPLACE (inserted_at AS _copy_data_ts)
FROM current_restaurant
JOIN (SELECT restaurant_id, min(_copy_data_ts) AS inserted_at FROM merged_restaurant GROUP BY ALL) USING (restaurant_id)
