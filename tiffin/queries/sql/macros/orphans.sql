SELECT $1 AS relation, $3::VARCHAR AS missing_id, count(*) AS child_rows
FROM $2 WHERE $3 IS NOT NULL AND $3::VARCHAR NOT IN (SELECT $5::VARCHAR FROM $4) GROUP BY ALL
