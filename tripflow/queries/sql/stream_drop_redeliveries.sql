SELECT DISTINCT * EXCLUDE (cab_id, received_at) FROM raw_trips
