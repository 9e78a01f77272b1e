WITH requests AS (
    SELECT table_name, column_name, count(DISTINCT tag) AS tags, min(tag) AS first_tag,
           bool_or(tag IS NULL OR tag NOT IN ('PII', 'PRICE', 'SENSITIVE', 'EMAIL')) AS is_bad,
           bool_or(EXISTS (SELECT 1 FROM lineage_edges WHERE source_table = table_name AND source_column = column_name
                           OR target_table = table_name AND target_column = column_name)) AS is_known
    FROM column_tags GROUP BY ALL)
SELECT table_name, column_name,
       CASE WHEN NOT is_known THEN 'UNKNOWN_COLUMN' WHEN is_bad THEN 'BAD_TAG' WHEN tags > 1 THEN 'CONFLICT'
            ELSE 'OK' END AS status,
       CASE WHEN status = 'OK' THEN first_tag END AS tag
FROM requests
