WITH cells AS (
    SELECT unnest([
        {name: 'tpep_pickup_datetime', value: tpep_pickup_datetime::VARCHAR, measure: pickup_second::DOUBLE},
        {name: 'tpep_dropoff_datetime', value: tpep_dropoff_datetime::VARCHAR, measure: dropoff_second::DOUBLE},
        {name: 'pickup_zip', value: raw_pickup_zip, measure: length(raw_pickup_zip)::DOUBLE},
        {name: 'dropoff_zip', value: raw_dropoff_zip, measure: length(raw_dropoff_zip)::DOUBLE},
        {name: 'trip_distance', value: (trip_distance + 0.0)::VARCHAR, measure: trip_distance},
        {name: 'fare_amount', value: (fare_amount + 0.0)::VARCHAR, measure: fare_amount}
    ], recursive := true)
    FROM main_rows
), names AS (
    SELECT unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'pickup_zip', 'dropoff_zip',
        'trip_distance', 'fare_amount']) AS column_name
)
SELECT column_name, count(name) AS row_count, count(name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    min(measure) FILTER (isfinite(measure)) AS min_value,
    max(measure) FILTER (isfinite(measure)) AS max_value,
    avg(measure) FILTER (isfinite(measure)) AS mean_value
FROM names LEFT JOIN cells ON name = column_name GROUP BY ALL
