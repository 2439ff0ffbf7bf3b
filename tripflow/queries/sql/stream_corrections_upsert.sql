SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, last_change_id
FROM corrected_rows
WHERE fare_amount > 0 AND trip_distance > 0
    AND epoch_us(tpep_dropoff_datetime) // 1000000 > epoch_us(tpep_pickup_datetime) // 1000000
