SELECT trip_id, tpep_dropoff_datetime, hour(tpep_dropoff_datetime)::INTEGER AS dropoff_hour,
    (dayofweek(tpep_dropoff_datetime) + 1)::INTEGER AS dropoff_day_of_week,
    dayname(tpep_dropoff_datetime) AS day_name
FROM raw_trips
