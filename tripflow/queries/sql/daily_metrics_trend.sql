WITH daily AS (
    SELECT pickup_date, count(*) AS total_rides, sum(fare_amount) AS total_fare,
        avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare, avg(speed) AS avg_speed
    FROM valid_trips GROUP BY ALL
)
SELECT *,
    (SELECT sum(total_rides) FROM daily e WHERE e.pickup_date BETWEEN d.pickup_date - 6 AND d.pickup_date)::BIGINT
        AS rides_7d,
    total_rides / (SELECT total_rides FROM daily e WHERE e.pickup_date = d.pickup_date - 7) AS rides_week_ratio
FROM daily d
