-- The main source with zoneless UTC times.
SELECT * REPLACE (
    make_timestamp(epoch_us(tpep_pickup_datetime)) AS tpep_pickup_datetime,
    make_timestamp(epoch_us(tpep_dropoff_datetime)) AS tpep_dropoff_datetime,
    make_timestamp(epoch_us(received_at)) AS received_at)
FROM taxi_trips
