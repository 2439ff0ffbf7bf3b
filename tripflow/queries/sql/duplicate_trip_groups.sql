SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pickup_zip, dropoff_zip, trip_distance, fare_amount,
    count(*) AS copies, count(DISTINCT (pickup_text, dropoff_text, raw_pickup_zip, raw_dropoff_zip)) AS spellings
FROM enriched_rows WHERE source = 'taxi_trips_text' AND is_valid
GROUP BY ALL HAVING count(*) > 1
