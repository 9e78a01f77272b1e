SELECT batch_ts, count(*) AS row_count, max(seconds) AS max_lag_seconds FROM delivery_lags GROUP BY ALL
