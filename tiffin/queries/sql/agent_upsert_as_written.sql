SELECT delivery_agent_id, name,
       CASE WHEN merges > 1 THEN agent.rating ELSE @number(rating_text, 2, 0)::DECIMAL(4, 2) END AS rating,
       merges > 1 AS was_updated, agent.rating AS intended_rating
FROM current_agent AS agent
JOIN (SELECT delivery_agent_id, count(*) AS merges FROM merged_agent GROUP BY ALL) USING (delivery_agent_id)
