WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, tpep_dropoff_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        district, trip_distance, minutes
    FROM valid_trips JOIN zip_areas ON zip = pickup_zip WHERE district IS NOT NULL
)
SELECT window_start, district, count(*) AS rides, sum(trip_distance) / sum(minutes) * 60 AS overall_mph
FROM windowed GROUP BY ALL
