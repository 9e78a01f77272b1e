WITH fates AS (
    SELECT _stg_file_name AS file_name,
           CASE WHEN NOT is_valid THEN 'rejected'
                WHEN _copy_data_ts = lag(_copy_data_ts) OVER newest_first THEN 'superseded'
                WHEN row_number() OVER newest_first > 1 THEN 'overwritten' ELSE 'live' END AS fate
    FROM typed_delivery
    WINDOW newest_first AS (PARTITION BY is_valid, delivery_id, order_id_fk, delivery_agent_id_fk
                            ORDER BY _copy_data_ts DESC, tie_rank DESC))
SELECT file_name, count(*) AS row_count, count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'overwritten') AS overwritten_rows, count(*) FILTER (fate = 'live') AS live_rows
FROM fates GROUP BY ALL
