SELECT source, date_trunc('month', pickup_date)::DATE AS pickup_month, count(*) AS total_rides,
    sum(fare_amount) AS total_fare, avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare,
    avg(speed) AS avg_speed
FROM enriched_rows WHERE is_valid GROUP BY ALL
