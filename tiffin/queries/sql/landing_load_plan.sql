WITH files AS (
    SELECT file_path, entity, md5(content) AS md5
    FROM landing_files
    LEFT JOIN (VALUES ('location', 'location'), ('restaurant', 'restaurant'), ('customer', 'customer'),
                      ('customer-address', 'address'), ('menu', 'menu'), ('delivery-agent', 'agent'),
                      ('delivery', 'delivery')) AS folders (folder, entity)
    ON regexp_extract(file_path, '^(initial|delta)/([^/]+)/', 2) = folder),
seen AS (
    SELECT file_path, entity, md5,
           max(loaded_at) FILTER (file_name = file_path AND file_md5 = md5) AS as_it_is,
           max(loaded_at) FILTER (file_name = file_path) AS by_name,
           max(loaded_at) FILTER (file_md5 = md5) AS by_content
    FROM files LEFT JOIN file_loads USING (entity) GROUP BY ALL)
SELECT file_path, entity, md5,
       CASE WHEN entity IS NULL THEN 'IGNORED' WHEN as_it_is IS NOT NULL THEN 'LOADED'
            WHEN by_name IS NOT NULL THEN 'REWRITTEN' WHEN by_content IS NOT NULL THEN 'COPY' ELSE 'NEW' END AS status,
       coalesce(as_it_is, by_name, by_content) AS last_loaded_at
FROM seen
