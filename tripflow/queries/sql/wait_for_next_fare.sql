WITH waits AS (
    SELECT ended.dropoff_zip, next.pickup_second - ended.dropoff_second AS wait
    FROM valid_trips ended ASOF LEFT JOIN valid_trips next
        ON ended.cab_id = next.cab_id AND ended.dropoff_second <= next.pickup_second
    WHERE ended.cab_id IS NOT NULL
)
SELECT dropoff_zip, count(*) AS dropoffs, count(*) FILTER (wait <= 7200) AS followed,
    avg(wait / 60) FILTER (wait <= 7200) AS avg_wait_minutes
FROM waits GROUP BY ALL
