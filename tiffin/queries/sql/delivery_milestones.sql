SELECT *,
       CASE WHEN picked_up_at >= created_at THEN date_diff('microsecond', created_at, picked_up_at) / 6e7 END
           AS minutes_to_pick_up,
       CASE WHEN delivered_at >= picked_up_at THEN date_diff('microsecond', picked_up_at, delivered_at) / 6e7 END
           AS minutes_on_the_road
FROM (SELECT delivery_id, order_id_fk, min(created_date) AS created_at,
             min(modified_date) FILTER (delivery_status = 'Assigned') AS assigned_at,
             min(modified_date) FILTER (delivery_status = 'Picked Up') AS picked_up_at,
             min(modified_date) FILTER (delivery_status = 'Delivered') AS delivered_at
      FROM typed_delivery WHERE is_valid GROUP BY ALL)
