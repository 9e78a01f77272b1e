WITH calendar AS (
    SELECT unnest(generate_series(min(_copy_data_ts)::DATE, max(_copy_data_ts)::DATE, INTERVAL 1 DAY))::DATE
               AS snapshot_date
    FROM raw_restaurant)
SELECT snapshot_date, location_id_fk, count(*) AS restaurants,
       count(*) FILTER (active_flag = 'Yes') AS active_restaurants,
       count(*) FILTER (active_flag = 'Yes' AND open_status = 'Open') AS open_restaurants
FROM (SELECT * FROM calendar JOIN merged_restaurant ON _copy_data_ts::DATE <= snapshot_date
      QUALIFY row_number() OVER (PARTITION BY snapshot_date, restaurant_id ORDER BY _copy_data_ts DESC) = 1)
GROUP BY ALL
