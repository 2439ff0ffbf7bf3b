SELECT pickup_day_of_week, dayname(tpep_pickup_datetime) AS day_name, count(*) AS total_rides,
    round(sum(fare_amount), 3) AS total_fare, round(avg(trip_distance), 3) AS avg_distance,
    round(avg(fare_amount), 3) AS avg_fare, round(avg(speed), 3) AS avg_speed
FROM main_rows GROUP BY ALL ORDER BY pickup_day_of_week NULLS FIRST
