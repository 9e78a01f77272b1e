SELECT (grouping(state_code) + grouping(city_tier))::INTEGER AS level, state_code, city_tier, count(*) AS deliveries,
       count(*) FILTER (delivery_status = 'Delivered') AS delivered, count(DISTINCT delivery_agent_id_fk) AS agents
FROM (SELECT delivery_status, delivery_agent_id_fk, coalesce(state_code, 'unknown') AS state_code,
             coalesce(city_tier, 'unknown') AS city_tier
      FROM current_delivery
      LEFT JOIN current_agent ON delivery_agent_id = delivery_agent_id_fk
      LEFT JOIN current_location ON location_id = location_id_fk)
GROUP BY ROLLUP (state_code, city_tier) HAVING count(*) > 0
