@last_merged(merged_agent, delivery_agent_id)
