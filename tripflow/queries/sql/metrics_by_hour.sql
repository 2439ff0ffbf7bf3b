SELECT pickup_hour, count(*) AS total_rides, sum(fare_amount) AS total_fare,
    avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare, avg(speed) AS avg_speed
FROM valid_trips GROUP BY ALL
