WITH versions AS (
    SELECT * FROM raw_trips WHERE received_at <= TIMESTAMP '2024-03-01'
    UNION ALL BY NAME
    SELECT * FROM effective_changes WHERE changed_at <= TIMESTAMP '2024-03-01'
), known AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000) / 60 AS minutes
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY
        changed_at DESC NULLS LAST, change_id DESC, received_at DESC, tpep_pickup_datetime DESC NULLS LAST,
        tpep_dropoff_datetime DESC NULLS LAST, pickup_zip DESC NULLS LAST, dropoff_zip DESC NULLS LAST,
        trip_distance DESC NULLS LAST, fare_amount DESC NULLS LAST) = 1
)
SELECT (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS pickup_day_of_week, dayname(tpep_pickup_datetime) AS day_name,
    count(*) AS total_rides, round(sum(fare_amount), 2) AS total_fare, round(avg(trip_distance), 2) AS avg_distance,
    round(avg(fare_amount), 2) AS avg_fare, round(avg(trip_distance / minutes * 60), 2) AS avg_speed
FROM known
WHERE change_type IS DISTINCT FROM 'delete' AND fare_amount > 0 AND trip_distance > 0 AND minutes > 0
GROUP BY ALL
