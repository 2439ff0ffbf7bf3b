-- The last delivery of each trip.
SELECT *, count(*) OVER (PARTITION BY trip_id) AS deliveries
FROM raw_trips
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY
    received_at DESC, tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST,
    pickup_zip DESC NULLS LAST, dropoff_zip DESC NULLS LAST, trip_distance DESC NULLS LAST,
    fare_amount DESC NULLS LAST, cab_id DESC NULLS LAST) = 1
