WITH pickups AS (
    SELECT cab_id, pickup_second, min(pickup_zip) AS pickup_zip FROM valid_trips WHERE cab_id IS NOT NULL GROUP BY ALL
), legs AS (
    SELECT ended.dropoff_zip, next.pickup_zip, next.pickup_second - ended.dropoff_second AS wait
    FROM valid_trips ended ASOF JOIN pickups next
        ON ended.cab_id = next.cab_id AND ended.dropoff_second <= next.pickup_second
)
SELECT a.district AS from_district, b.district AS to_district, count(*) AS legs, avg(wait / 60) AS avg_wait_minutes,
    avg(sqrt((b.x_miles - a.x_miles) ** 2 + (b.y_miles - a.y_miles) ** 2)) AS avg_straight_miles
FROM legs LEFT JOIN zip_areas a ON a.zip = dropoff_zip LEFT JOIN zip_areas b ON b.zip = pickup_zip
WHERE wait <= 7200 GROUP BY ALL
