WITH local AS (
    SELECT *, timezone('America/Chicago', timezone('UTC', tpep_pickup_datetime)) AS pickup FROM valid_trips
)
SELECT (dayofweek(pickup) + 1)::INTEGER AS pickup_day_of_week, dayname(pickup) AS day_name,
    count(*) AS total_rides, round(sum(fare_amount), 2) AS total_fare, round(avg(trip_distance), 2) AS avg_distance,
    round(avg(fare_amount), 2) AS avg_fare, round(avg(speed), 2) AS avg_speed
FROM local GROUP BY 1, 2 ORDER BY 1
