SELECT _copy_data_ts AS batch_ts, 'INSERT' AS change_action,
       row_number() OVER (PARTITION BY customer_id ORDER BY _copy_data_ts) > 1 AS is_update, *
FROM merged_customer
UNION ALL
SELECT lead(_copy_data_ts) OVER (PARTITION BY customer_id ORDER BY _copy_data_ts) AS batch_ts, 'DELETE', true, *
FROM merged_customer QUALIFY batch_ts IS NOT NULL
