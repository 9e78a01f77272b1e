WITH old_rows AS (
    SELECT * EXCLUDE (eff_start_date, eff_end_date, is_current) FROM restaurant_versions
    WHERE eff_start_date <= TIMESTAMP '2024-03-03 12:00:00'
    QUALIFY eff_start_date = max(eff_start_date) OVER (PARTITION BY restaurant_id)),
new_rows AS (SELECT * EXCLUDE (eff_start_date, eff_end_date, is_current) FROM restaurant_versions WHERE is_current)
SELECT restaurant_id, 'DELETE' AS change_action, true AS is_update, * EXCLUDE (restaurant_id)
FROM (FROM old_rows EXCEPT FROM new_rows)
UNION ALL
SELECT restaurant_id, 'INSERT', restaurant_id IN (SELECT restaurant_id FROM old_rows), * EXCLUDE (restaurant_id)
FROM (FROM new_rows EXCEPT FROM old_rows)
