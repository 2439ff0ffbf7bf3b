-- The valid trips with two usable ZIPs.
SELECT * FROM valid_trips WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL
