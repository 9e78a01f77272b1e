SELECT * EXCLUDE (is_training) FROM timed_deliveries WHERE NOT is_training
