WITH finished AS (
    SELECT pickup_zip, dropoff_zip, tpep_dropoff_datetime AS previous_dropoff, min(minutes) AS previous_minutes
    FROM routed_trips GROUP BY ALL
)
SELECT trip_id, t.pickup_zip, t.dropoff_zip, tpep_pickup_datetime, minutes, previous_dropoff, previous_minutes
FROM routed_trips t ASOF LEFT JOIN finished f
    ON t.pickup_zip = f.pickup_zip AND t.dropoff_zip = f.dropoff_zip AND tpep_pickup_datetime >= previous_dropoff
