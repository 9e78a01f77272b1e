WITH changes AS (
    SELECT DISTINCT menu_id, commit_ts, change_id, change_action,
           struct_pack(restaurant_id_fk, item_name, description, price, category, availability, item_type) AS image
    FROM menu_feed WHERE change_action IN ('INSERT', 'DELETE')),
ends AS (
    SELECT * FROM changes
    WINDOW item AS (PARTITION BY menu_id ORDER BY commit_ts, change_id)
    QUALIFY CASE change_action WHEN 'DELETE' THEN lag(change_id) OVER item ELSE lead(change_id) OVER item END IS NULL)
SELECT menu_id, change_action, is_update, unnest(image)
FROM (SELECT *, count(*) OVER (PARTITION BY menu_id) = 2 AS is_update FROM ends
      QUALIFY count(*) OVER (PARTITION BY menu_id, image) = 1)
