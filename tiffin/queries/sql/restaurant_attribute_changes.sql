WITH texts AS (
    SELECT restaurant_id, _copy_data_ts AS batch_ts,
           COLUMNS(* EXCLUDE (restaurant_id, created_dt, modified_dt, @audit_columns()))::VARCHAR
    FROM merged_restaurant),
steps AS (
    SELECT *, lag(text) OVER history AS was, row_number() OVER history AS arrival
    FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (restaurant_id, batch_ts))))
    WINDOW history AS (PARTITION BY restaurant_id, column_name ORDER BY batch_ts))
SELECT batch_ts, column_name, count(*) AS changed_keys, count(*) - count(text) AS to_null,
       count(*) - count(was) AS from_null
FROM steps WHERE arrival > 1 AND text IS DISTINCT FROM was GROUP BY ALL
