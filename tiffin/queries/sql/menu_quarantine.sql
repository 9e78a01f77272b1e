SELECT *, concat_ws(',',
    CASE WHEN @integer(menuid) IS NULL THEN 'menuid' END,
    CASE WHEN @integer(restaurantid) IS NULL THEN 'restaurantid' END,
    CASE WHEN itemname IS NULL THEN 'itemname' END,
    CASE WHEN description IS NULL THEN 'description' END,
    CASE WHEN @number(price, 10, 2) IS NULL THEN 'price' END) AS failed_fields
FROM raw_menu WHERE failed_fields <> ''
