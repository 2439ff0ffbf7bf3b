WITH marked AS (
    SELECT *, tpep_pickup_datetime > INTERVAL 2 HOUR + max(tpep_dropoff_datetime) OVER (
        PARTITION BY cab_id ORDER BY tpep_pickup_datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM valid_trips WHERE cab_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cab_id ORDER BY tpep_pickup_datetime) AS shift FROM marked
)
SELECT cab_id, min(tpep_pickup_datetime) AS shift_start, max(tpep_dropoff_datetime) AS shift_end,
    count(*) AS trips, sum(fare_amount) AS total_fare, sum(minutes) AS trip_minutes
FROM numbered GROUP BY cab_id, shift
