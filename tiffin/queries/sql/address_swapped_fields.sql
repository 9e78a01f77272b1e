SELECT _stg_file_name AS file_name, count(*) AS row_count,
       count(*) FILTER (state SIMILAR TO '[0-9]{6}' AND coalesce(pincode, '') NOT SIMILAR TO '[0-9]{6}')
           AS swapped_rows,
       swapped_rows > row_count / 2 AS mostly_swapped
FROM raw_address GROUP BY _stg_file_name HAVING swapped_rows > 0
