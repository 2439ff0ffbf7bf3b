SELECT cab_id, count(*) OVER cab AS trips, sum(fare_amount) OVER cab AS total_fare, trip_id AS last_trip_id,
    tpep_dropoff_datetime AS last_dropoff, dropoff_zip AS last_zip
FROM valid_trips WHERE cab_id IS NOT NULL
WINDOW cab AS (PARTITION BY cab_id)
QUALIFY row_number() OVER (
    PARTITION BY cab_id ORDER BY tpep_dropoff_datetime DESC, trip_id DESC, dropoff_zip DESC NULLS LAST) = 1
