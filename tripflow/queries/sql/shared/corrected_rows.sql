-- The trips that exist once all corrections are applied.
WITH deciding AS (
    SELECT * FROM effective_changes
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_zip, dropoff_zip, trip_distance, fare_amount,
    'unchanged' AS outcome, NULL::BIGINT AS last_change_id
FROM current_rows ANTI JOIN deciding USING (trip_id)
UNION ALL
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_zip, dropoff_zip, trip_distance, fare_amount,
    if(trip_id IN (SELECT trip_id FROM taxi_trips), 'updated', 'inserted'), change_id
FROM deciding WHERE change_type = 'upsert'
