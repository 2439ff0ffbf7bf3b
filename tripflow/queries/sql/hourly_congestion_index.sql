WITH usual AS (
    SELECT pickup_zip, dropoff_zip, median(minutes) AS usual_minutes
    FROM routed_trips GROUP BY ALL HAVING count(*) >= 5
)
SELECT pickup_day_of_week, pickup_hour, count(*) AS trips, median(minutes / usual_minutes) AS congestion_index
FROM routed_trips JOIN usual USING (pickup_zip, dropoff_zip) GROUP BY ALL
