SELECT DISTINCT * EXCLUDE (@audit_columns()) FROM raw_agent
