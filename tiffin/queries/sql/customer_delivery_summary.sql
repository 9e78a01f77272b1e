SELECT customer_id, count(DISTINCT address_id) AS addresses, count(DISTINCT order_id_fk) AS order_count,
       count(DISTINCT order_id_fk) FILTER (delivery_status = 'Delivered') AS delivered_orders,
       max(delivery_date) FILTER (delivery_status = 'Delivered') AS last_delivered_at
FROM current_customer
LEFT JOIN current_address ON customer_id_fk::VARCHAR = customer_id
LEFT JOIN current_delivery ON customer_address_id_fk = address_id
GROUP BY ALL
