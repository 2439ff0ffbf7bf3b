-- The source with text times: the raw texts, and the instants that they name.
WITH read AS (
    SELECT *, list_transform(
        list_transform([tpep_pickup_datetime, tpep_dropoff_datetime], lambda text: regexp_extract(
            text,
            '^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):(\d\d))?)? *$',
            ['day', 'clock', 'sign', 'hours', 'minutes'])),
        lambda part: try_cast(trim(part.day || ' ' || part.clock) AS TIMESTAMP) - to_minutes(
            coalesce(try_cast(part.hours AS INTEGER) * 60 + try_cast(part.minutes AS INTEGER), 0)
            * if(part.sign = '-', -1, 1))) AS instants
    FROM taxi_trips_text
)
SELECT tpep_pickup_datetime AS pickup_text, tpep_dropoff_datetime AS dropoff_text,
    instants[1] AS tpep_pickup_datetime, instants[2] AS tpep_dropoff_datetime,
    pickup_zip, dropoff_zip, trip_distance, fare_amount
FROM read
