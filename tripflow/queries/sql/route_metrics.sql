WITH routes AS (
    SELECT pickup_zip, dropoff_zip, count(*) AS total_rides, sum(fare_amount) AS total_fare,
        avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare, avg(speed) AS avg_speed
    FROM routed_trips GROUP BY ALL
)
SELECT there.*, coalesce(back.total_rides, 0) AS return_rides
FROM routes there LEFT JOIN routes back
    ON back.pickup_zip = there.dropoff_zip AND back.dropoff_zip = there.pickup_zip
