(SELECT *, [coalesce('+' || field, '') FOR field IN [*COLUMNS('^[a-z]')]] AS source_text FROM $1) AS raw
