WITH archived AS (
    SELECT pickup_date, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, max(fare_amount) AS fare_amount
    FROM enriched_rows WHERE source = 'taxi_trips_archive' AND is_valid GROUP BY ALL
), merged AS (
    SELECT pickup_date, fare_amount, false AS inserted FROM valid_trips
    UNION ALL
    SELECT pickup_date, fare_amount, true
    FROM archived ANTI JOIN valid_trips USING (tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance)
)
SELECT pickup_date, count(*) FILTER (NOT inserted) AS existing_rows, count(*) FILTER (inserted) AS inserted_rows,
    sum(fare_amount) AS total_fare
FROM merged GROUP BY ALL
