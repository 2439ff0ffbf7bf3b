SELECT least(floor(trip_distance), 20)::INTEGER AS band_miles, count(*) AS total_rides,
    count(*) / (SELECT count(*) FROM finite_trips) AS ride_share, avg(fare_amount) AS avg_fare,
    stddev_samp(fare_amount) AS fare_stddev, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM finite_trips GROUP BY 1
