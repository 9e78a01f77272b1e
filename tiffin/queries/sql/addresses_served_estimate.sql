SELECT served_on, count(*) AS deliveries FROM served_deliveries GROUP BY ALL
