WITH marked AS (
    SELECT pickup_zip, min(trip_id) OVER nearby <> max(trip_id) OVER nearby AS has_partner
    FROM routed_trips
    WINDOW nearby AS (
        PARTITION BY pickup_zip, dropoff_zip ORDER BY pickup_second RANGE BETWEEN 300 PRECEDING AND 300 FOLLOWING)
)
SELECT pickup_zip, count(*) AS trips, count(*) FILTER (has_partner) AS poolable, poolable / trips AS poolable_share
FROM marked GROUP BY pickup_zip
