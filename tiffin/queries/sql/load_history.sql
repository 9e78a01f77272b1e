SELECT * FROM file_loads QUALIFY loaded_at >= max(loaded_at) OVER () - INTERVAL 1 HOUR
