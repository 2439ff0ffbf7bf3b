WITH RECURSIVE links AS (
    SELECT pickup_zip, dropoff_zip, median(minutes) AS length FROM area_trips GROUP BY ALL HAVING count(*) >= 3
), origin AS (
    SELECT pickup_zip AS zip FROM area_trips GROUP BY ALL ORDER BY count(*) DESC, zip LIMIT 1
), reached(zip, travel_minutes) USING KEY (zip) AS (
    SELECT zip, 0::DOUBLE FROM origin
    UNION ALL
    SELECT dropoff_zip, min(reached.travel_minutes + length)
    FROM reached JOIN links ON pickup_zip = reached.zip LEFT JOIN recurring.reached known ON known.zip = dropoff_zip
    WHERE known.zip IS NULL OR reached.travel_minutes + length < known.travel_minutes
    GROUP BY ALL
)
SELECT zip, (SELECT zip FROM origin) AS origin_zip, travel_minutes FROM reached
