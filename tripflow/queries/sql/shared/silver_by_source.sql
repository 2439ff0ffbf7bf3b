-- The cleaned table of each source.
SELECT source, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_zip, dropoff_zip, trip_distance, fare_amount,
    minutes AS trip_duration_minutes, speed AS avg_speed_mph, pickup_hour, pickup_day_of_week
FROM enriched_rows WHERE is_valid
