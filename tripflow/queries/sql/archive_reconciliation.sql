WITH trips AS (
    SELECT pickup_date, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
        max(fare_amount) FILTER (source = 'taxi_trips') AS main_fare,
        max(fare_amount) FILTER (source = 'taxi_trips_archive') AS other_fare
    FROM enriched_rows WHERE is_valid AND source <> 'taxi_trips_text' GROUP BY ALL
)
SELECT pickup_date, count(*) FILTER (main_fare = other_fare) AS same_fare,
    count(*) FILTER (main_fare <> other_fare) AS different_fare,
    count(*) FILTER (other_fare IS NULL) AS only_in_main, count(*) FILTER (main_fare IS NULL) AS only_in_other,
    coalesce(sum(other_fare - main_fare), 0) AS fare_gap
FROM trips GROUP BY pickup_date HAVING count(other_fare) > 0
