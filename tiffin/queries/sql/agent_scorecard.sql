SELECT *, rank() OVER (PARTITION BY location_id_fk ORDER BY delivered DESC) AS location_rank
FROM (SELECT delivery_agent_id, location_id_fk, rating, count(delivery_id) AS deliveries,
             count(*) FILTER (delivery_status = 'Delivered') AS delivered,
             avg(date_diff('microsecond', created_date, delivery_date) / 6e7)
                 FILTER (delivery_status = 'Delivered' AND delivery_date >= created_date) AS mean_minutes
      FROM current_agent LEFT JOIN current_delivery ON delivery_agent_id_fk = delivery_agent_id GROUP BY ALL)
