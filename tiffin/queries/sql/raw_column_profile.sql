SELECT entity, field, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count, max(length(text))::INTEGER AS max_length
FROM all_cells GROUP BY ALL
