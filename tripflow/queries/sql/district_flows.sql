SELECT a.district AS pickup_district, b.district AS dropoff_district, count(*) AS total_rides,
    sum(fare_amount) AS total_fare, sum(trip_distance) / sum(minutes) * 60 AS overall_mph
FROM valid_trips LEFT JOIN zip_areas a ON a.zip = pickup_zip LEFT JOIN zip_areas b ON b.zip = dropoff_zip
GROUP BY ALL
