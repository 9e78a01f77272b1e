SELECT *, EXISTS (SELECT 1 FROM merged_menu AS later WHERE later.menu_id = stale.menu_id
                  AND later._copy_data_ts > batch_ts AND later.modified_dt >= lost_modified_dt) AS healed
FROM (SELECT menu_id, _copy_data_ts AS batch_ts, _stg_file_name AS file_name, modified_dt AS stale_modified_dt,
             lag(modified_dt) OVER (PARTITION BY menu_id ORDER BY _copy_data_ts) AS lost_modified_dt
      FROM merged_menu QUALIFY stale_modified_dt < lost_modified_dt) AS stale
