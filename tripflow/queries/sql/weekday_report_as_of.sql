SELECT (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS pickup_day_of_week, dayname(tpep_pickup_datetime) AS day_name,
    count(*) AS total_rides, round(sum(fare_amount), 2) AS total_fare, round(avg(trip_distance), 2) AS avg_distance,
    round(avg(fare_amount), 2) AS avg_fare, round(avg(trip_distance / minutes * 60), 2) AS avg_speed
FROM valid_trips
WHERE received_at < TIMESTAMP '2024-03-01'
GROUP BY ALL
