WITH images AS (
    SELECT address_id, _copy_data_ts, [flat_no, house_no, floor, building, landmark, locality, city, state, pincode,
                                       coordinates, primary_flag, address_type] AS image
    FROM merged_address),
pairs AS (
    SELECT address_id, arg_max(image, _copy_data_ts) FILTER (_copy_data_ts <= TIMESTAMP '2024-03-02 12:00:00') AS was,
           arg_max(image, _copy_data_ts) AS now, max(_copy_data_ts) AS last_batch_ts
    FROM images GROUP BY ALL)
SELECT address_id, CASE WHEN was IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS change_type,
       CASE WHEN was IS NOT NULL THEN array_to_string(list_filter(
           ['flat_no', 'house_no', 'floor', 'building', 'landmark', 'locality', 'city', 'state', 'pincode',
            'coordinates', 'primary_flag', 'address_type'],
           lambda name, place: was[place] IS DISTINCT FROM now[place]), ',') END AS changed_columns,
       last_batch_ts
FROM pairs WHERE was IS DISTINCT FROM now
