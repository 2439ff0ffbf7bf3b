WITH spans AS (SELECT DISTINCT cab_id, trip_id, pickup_second, dropoff_second FROM valid_trips)
SELECT a.cab_id, a.trip_id AS trip_id_a, b.trip_id AS trip_id_b,
    max(least(a.dropoff_second, b.dropoff_second) - greatest(a.pickup_second, b.pickup_second)) AS overlap_seconds
FROM spans a JOIN spans b ON a.cab_id = b.cab_id AND a.trip_id < b.trip_id
    AND a.pickup_second < b.dropoff_second AND b.pickup_second < a.dropoff_second
GROUP BY ALL
