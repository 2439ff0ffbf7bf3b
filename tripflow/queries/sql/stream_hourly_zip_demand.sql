SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, pickup_zip, count(*) AS rides,
    sum(fare_amount) AS total_fare
FROM valid_trips GROUP BY ALL
