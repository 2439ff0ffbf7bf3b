SELECT trip_id, trip_distance, minutes,
    sqrt((b.x_miles - a.x_miles) ** 2 + (b.y_miles - a.y_miles) ** 2) AS straight_miles,
    speed > 80 AS too_fast, minutes > 180 AS too_long,
    coalesce(trip_distance < straight_miles / 2, false) AS too_short
FROM finite_trips LEFT JOIN zip_areas a ON a.zip = pickup_zip LEFT JOIN zip_areas b ON b.zip = dropoff_zip
WHERE too_fast OR too_long OR too_short
