WITH RECURSIVE observed AS (
    SELECT pickup_zip, dropoff_zip, count(*) AS observed_rides FROM routed_trips GROUP BY ALL
), pickups AS (
    SELECT pickup_zip, count(*) AS pickup_target FROM valid_trips SEMI JOIN observed USING (pickup_zip) GROUP BY ALL
), dropoffs AS (
    SELECT dropoff_zip, count(*) * (SELECT sum(pickup_target) FROM pickups) / sum(count(*)) OVER () AS dropoff_target
    FROM valid_trips SEMI JOIN observed USING (dropoff_zip) GROUP BY dropoff_zip
), fitted AS (
    SELECT 0 AS step, observed_rides::DOUBLE AS cell, pickup_zip, dropoff_zip, observed_rides,
        pickup_target, dropoff_target
    FROM observed JOIN pickups USING (pickup_zip) JOIN dropoffs USING (dropoff_zip)
    UNION ALL
    SELECT step + 1, cell * if(step % 2 = 0,
            pickup_target / sum(cell) OVER (PARTITION BY pickup_zip),
            dropoff_target / sum(cell) OVER (PARTITION BY dropoff_zip)),
        pickup_zip, dropoff_zip, observed_rides, pickup_target, dropoff_target
    FROM fitted WHERE step < 40
)
SELECT pickup_zip, dropoff_zip, observed_rides, cell AS balanced_rides FROM fitted WHERE step = 40
