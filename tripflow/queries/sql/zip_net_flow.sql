WITH ends AS (
    SELECT pickup_zip AS zip, pickup_hour AS hour_of_day, true AS is_pickup FROM valid_trips
    UNION ALL
    SELECT dropoff_zip, hour(tpep_dropoff_datetime)::INTEGER, false FROM valid_trips
), counted AS (
    SELECT zip, hour_of_day, count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM ends WHERE zip IS NOT NULL GROUP BY ALL
)
SELECT *, dropoffs - pickups AS net_inflow,
    (sum(dropoffs - pickups) OVER (PARTITION BY zip ORDER BY hour_of_day))::BIGINT AS running_inflow
FROM counted
