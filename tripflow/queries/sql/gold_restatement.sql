WITH sides AS (
    SELECT false AS is_after, * FROM current_rows
    UNION ALL BY NAME
    SELECT true AS is_after, * FROM corrected_rows
)
SELECT (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS pickup_day_of_week,
    count(*) FILTER (NOT is_after) AS rides_before, count(*) FILTER (is_after) AS rides_after,
    coalesce(sum(fare_amount) FILTER (NOT is_after), 0) AS fare_before,
    coalesce(sum(fare_amount) FILTER (is_after), 0) AS fare_after
FROM sides
WHERE fare_amount > 0 AND trip_distance > 0
    AND epoch_us(tpep_dropoff_datetime) // 1000000 > epoch_us(tpep_pickup_datetime) // 1000000
GROUP BY ALL
