SELECT delivery_agent_id, phone, count(*) OVER (PARTITION BY phone) AS agents_sharing,
       min(delivery_agent_id) OVER (PARTITION BY phone) AS first_agent_id
FROM current_agent QUALIFY agents_sharing > 1
