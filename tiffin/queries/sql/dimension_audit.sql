SELECT menu_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
       count(*) FILTER (eff_end_date < next_start) AS gap_count,
       count(next_start) FILTER (eff_end_date IS NULL OR eff_end_date > next_start) AS overlap_count,
       count(*) FILTER (eff_end_date <= eff_start_date) AS bad_periods,
       count(*) FILTER (is_current <> (eff_end_date IS NULL)) AS flag_conflicts
FROM (SELECT *, lead(eff_start_date) OVER history AS next_start FROM stored_menu_dim
      WINDOW history AS (PARTITION BY menu_id ORDER BY eff_start_date, eff_end_date NULLS LAST))
GROUP BY menu_id
HAVING current_versions <> 1 OR gap_count + overlap_count + bad_periods + flag_conflicts > 0
