WITH merges AS (
    SELECT _copy_data_ts, row_number() OVER (PARTITION BY menu_id ORDER BY _copy_data_ts) AS arrival FROM merged_menu)
SELECT batch_ts,
       (SELECT count(*) FROM merges WHERE _copy_data_ts = batch_ts AND arrival = 1) AS clean_inserted,
       (SELECT count(*) FROM merges WHERE _copy_data_ts = batch_ts AND arrival > 1) AS clean_updated,
       (SELECT count(*) FROM menu_versions WHERE eff_start_date = batch_ts) AS versions_opened,
       (SELECT count(*) FROM menu_versions WHERE eff_end_date = batch_ts) AS versions_closed
FROM (SELECT DISTINCT _copy_data_ts AS batch_ts FROM raw_menu)
