WITH lenient AS (
    SELECT entity, unnest(['createddate', 'modifieddate'] || others) AS field FROM (VALUES
        ('restaurant', ['pricing_for_2', 'locationid', 'latitude', 'longitude']), ('customer', ['dob', 'anniversary']),
        ('address', []), ('menu', ['availability']), ('agent', ['rating'])) AS declared (entity, others)),
texts AS (
    SELECT entity, field, text, count(text) AS cells,
           text IS NOT NULL AND CASE
               WHEN field = 'pricing_for_2' THEN @number(text, 10, 2) IS NULL
               WHEN field = 'locationid' THEN @integer(text) IS NULL
               WHEN field IN ('latitude', 'longitude') THEN @number(text, 9, 6) IS NULL
               WHEN field IN ('dob', 'anniversary') THEN @date(text) IS NULL
               WHEN field = 'availability' THEN lower(text) NOT IN ('true', 'false')
               WHEN field = 'rating' THEN @number(text, 4, 2) IS NULL
               WHEN entity = 'restaurant' THEN @time(text, ' ', 9) IS NULL
               WHEN entity = 'customer' THEN @time(text, 'T', 6) IS NULL
               WHEN entity = 'address' THEN @time(text, 'T', 0) IS NULL
               ELSE @iso_time(text) IS NULL END AS is_lost
    FROM lenient LEFT JOIN all_cells USING (entity, field) GROUP BY entity, field, text)
SELECT entity, field, sum(cells)::BIGINT AS filled, coalesce(sum(cells) FILTER (is_lost), 0)::BIGINT AS lost,
       first(text ORDER BY cells DESC, text) FILTER (is_lost) AS top_lost_text
FROM texts GROUP BY ALL
