SELECT * FROM (
    SELECT entity || '.' || field AS field, text AS key_value, count(*) AS approx_rows,
           (sum(count(*)) OVER (PARTITION BY entity, field))::BIGINT AS table_rows
    FROM all_cells GROUP BY entity, all_cells.field, text)
WHERE field IN ('delivery.deliveryagentid', 'delivery.addressid', 'menu.restaurantid', 'address.customerid')
AND key_value IS NOT NULL AND approx_rows * 100 >= table_rows
