SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, raw_pickup_zip AS pickup_zip,
    raw_dropoff_zip AS dropoff_zip, trip_distance, fare_amount, cab_id, received_at,
    array_to_string(failed, ',') AS failed_rules
FROM checked_rows WHERE len(failed) > 0
