WITH marked AS (
    SELECT *, tpep_pickup_datetime > INTERVAL 90 MINUTE + lag(tpep_pickup_datetime) OVER (
        PARTITION BY cab_id ORDER BY tpep_pickup_datetime) AS opens
    FROM valid_trips WHERE cab_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cab_id ORDER BY tpep_pickup_datetime) AS session FROM marked
)
SELECT cab_id, min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    count(*) AS trips, sum(fare_amount) AS total_fare
FROM numbered GROUP BY cab_id, session
