-- Every row of the three sources, with clean ZIPs, derived columns and the verdict of the quality rules.
WITH sources AS (
    SELECT 'taxi_trips' AS source, * FROM raw_trips
    UNION ALL BY NAME
    SELECT 'taxi_trips_text' AS source, * FROM parsed_text_trips
    UNION ALL BY NAME
    SELECT 'taxi_trips_archive' AS source, * REPLACE (
        if(pickup_zip < 1e7, pickup_zip::VARCHAR, NULL) AS pickup_zip,
        if(dropoff_zip < 1e7, dropoff_zip::VARCHAR, NULL) AS dropoff_zip)
    FROM taxi_trips_archive
)
SELECT * REPLACE (
        nullif(regexp_extract(pickup_zip, '^ *([0-9]+)(?:\.0+)? *$', 1), '') AS pickup_zip,
        nullif(regexp_extract(dropoff_zip, '^ *([0-9]+)(?:\.0+)? *$', 1), '') AS dropoff_zip),
    pickup_zip AS raw_pickup_zip,
    dropoff_zip AS raw_dropoff_zip,
    epoch_us(tpep_pickup_datetime) // 1000000 AS pickup_second,
    epoch_us(tpep_dropoff_datetime) // 1000000 AS dropoff_second,
    (dropoff_second - pickup_second) / 60 AS minutes,
    trip_distance / nullif(minutes, 0) * 60 AS speed,
    tpep_pickup_datetime::DATE AS pickup_date,
    hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
    (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS pickup_day_of_week,
    coalesce(fare_amount > 0 AND trip_distance > 0 AND minutes > 0, false) AS is_valid
FROM sources
