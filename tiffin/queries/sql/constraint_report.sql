WITH checks AS (
    SELECT entity, unnest(fields) AS field, is_required, kind, longest FROM (VALUES
        ('location', ['locationid'], true, 'integer', NULL),
        ('location', ['city', 'state'], true, 'text', 100),
        ('location', ['zipcode', 'activeflag'], true, 'text', 10),
        ('location', ['createddate'], true, 'time', NULL),
        ('location', ['modifieddate'], false, 'time', NULL),
        ('restaurant', ['restaurantid'], true, 'integer', NULL),
        ('restaurant', ['name'], true, 'text', 100),
        ('restaurant', ['restaurant_phone'], false, 'text', 15),
        ('restaurant', ['operatinghours', 'locality'], false, 'text', 100),
        ('restaurant', ['activeflag', 'openstatus'], false, 'text', 10),
        ('customer', ['customerid'], true, 'text', NULL),
        ('customer', ['name'], true, 'text', 100),
        ('customer', ['mobile'], false, 'text', 15),
        ('customer', ['email'], false, 'text', 100),
        ('customer', ['loginbyusing'], false, 'text', 50),
        ('customer', ['gender'], false, 'text', 10),
        ('address', ['addressid'], true, 'integer', NULL),
        ('address', ['customerid'], false, 'integer', NULL),
        ('menu', ['menuid', 'restaurantid'], true, 'integer', NULL),
        ('menu', ['itemname', 'description'], true, 'text', NULL),
        ('menu', ['price'], true, 'price', NULL),
        ('agent', ['deliveryagentid', 'locationid'], true, 'integer', NULL),
        ('agent', ['name', 'phone', 'vehicletype'], true, 'text', NULL),
        ('delivery', ['deliveryid', 'orderid', 'deliveryagentid', 'addressid'], true, 'integer', NULL),
        ('delivery', ['deliverydate', 'createddate', 'modifieddate'], false, 'iso_time', NULL)
    ) AS declared (entity, fields, is_required, kind, longest)),
verdicts AS (
    SELECT entity, _copy_data_ts AS batch_ts, field,
           CASE WHEN text IS NULL THEN CASE WHEN is_required THEN 'missing' END
                WHEN kind = 'integer' AND @integer(text) IS NULL OR kind = 'price' AND @number(text, 10, 2) IS NULL
                     OR kind = 'time' AND @time(text, ' ', 0) IS NULL OR kind = 'iso_time' AND @iso_time(text) IS NULL
                THEN 'unreadable'
                WHEN length(text) > longest THEN 'too_long'
                WHEN field = 'state' AND text NOT IN (SELECT name FROM states WHERE code IS NOT NULL)
                THEN 'unknown_state' END AS rule
    FROM all_cells JOIN checks USING (entity, field))
SELECT *, count(*) AS violations FROM verdicts WHERE rule IS NOT NULL GROUP BY ALL
