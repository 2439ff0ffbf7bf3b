-- Every row of the main source with the names of the rules that it breaks.
SELECT *, list_filter([
        if(fare_amount > 0, NULL, 'fare'),
        if(trip_distance > 0, NULL, 'distance'),
        if(minutes > 0, NULL, 'duration'),
        if(tpep_pickup_datetime IS NOT NULL, NULL, 'pickup'),
        if(tpep_dropoff_datetime IS NOT NULL, NULL, 'dropoff'),
        if(tpep_dropoff_datetime > tpep_pickup_datetime, NULL, 'order')
    ], lambda rule: rule IS NOT NULL) AS failed
FROM main_rows
