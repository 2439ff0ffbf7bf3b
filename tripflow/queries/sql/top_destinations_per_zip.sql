WITH routes AS (SELECT pickup_zip, dropoff_zip, count(*) AS rides FROM routed_trips GROUP BY ALL)
SELECT pickup_zip,
    (row_number() OVER (PARTITION BY pickup_zip ORDER BY rides DESC, dropoff_zip))::INTEGER AS destination_rank,
    dropoff_zip, area_name AS dropoff_area, rides, rides / sum(rides) OVER (PARTITION BY pickup_zip) AS ride_share
FROM routes LEFT JOIN zip_areas ON zip = dropoff_zip
QUALIFY destination_rank <= 3
