WITH measures AS (
    SELECT pickup_day_of_week, unnest(['fare', 'distance', 'minutes', 'speed']) AS measure,
        unnest([fare_amount, trip_distance, minutes, speed]) AS value
    FROM finite_trips
)
SELECT pickup_day_of_week, measure, count(*) AS trips, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.99) AS p99
FROM measures GROUP BY ALL
