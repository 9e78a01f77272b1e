-- An agent keeps the name that it was inserted with.
SELECT * REPLACE (first_value(name) OVER (PARTITION BY delivery_agent_id ORDER BY _copy_data_ts) AS name)
FROM (@merged(typed_agent, delivery_agent_id))
