SELECT *, CASE WHEN content_sha1 IS NOT NULL THEN count(*) OVER (PARTITION BY content_sha1) END AS rows_sharing
FROM (SELECT menu_id, eff_start_date,
             sha1(menu_id::VARCHAR || restaurant_id_fk || item_name || description || price || category
                  || availability || item_type) AS content_sha1
      FROM stored_menu_dim)
