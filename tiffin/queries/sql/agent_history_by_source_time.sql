WITH moments AS (
    SELECT delivery_agent_id, struct_pack(phone, vehicle_type, location_id_fk, status, gender, rating) AS image,
           coalesce(modified_dt, created_dt) AS valid_from
    FROM typed_agent WHERE is_valid AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery_agent_id, valid_from ORDER BY _copy_data_ts DESC, tie_rank DESC) = 1)
SELECT delivery_agent_id, unnest(image), valid_from,
       lead(valid_from) OVER (PARTITION BY delivery_agent_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM (SELECT * FROM moments
      QUALIFY image IS DISTINCT FROM lag(image) OVER (PARTITION BY delivery_agent_id ORDER BY valid_from))
