-- The valid trips that statistics can use.
SELECT * FROM valid_trips WHERE isfinite(fare_amount) AND isfinite(trip_distance)
