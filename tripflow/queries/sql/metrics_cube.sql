SELECT grouping(district, pickup_day_of_week, pickup_hour)::INTEGER AS rollup_level,
    district, pickup_day_of_week, pickup_hour, count(*) AS total_rides, sum(fare_amount) AS total_fare,
    avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare, avg(speed) AS avg_speed
FROM valid_trips LEFT JOIN zip_areas ON zip = pickup_zip
GROUP BY CUBE (district, pickup_day_of_week, pickup_hour) HAVING count(*) > 0
