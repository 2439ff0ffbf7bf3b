WITH by_zip AS (
    SELECT trip_id, trip_distance, fare_amount, pickup_zip, dropoff_zip, origin.district AS pickup_district,
        destination.district AS dropoff_district, date_trunc('hour', tpep_pickup_datetime) AS hour,
        count(DISTINCT trip_id) OVER (PARTITION BY hour, pickup_zip, dropoff_zip) AS sharing_zips
    FROM valid_trips
    LEFT JOIN zip_areas AS origin ON origin.zip = pickup_zip
    LEFT JOIN zip_areas AS destination ON destination.zip = dropoff_zip
), by_district AS (
    SELECT *, count(DISTINCT trip_id) OVER (PARTITION BY hour, pickup_district, dropoff_district) AS sharing_districts
    FROM by_zip WHERE sharing_zips < 3
)
SELECT 'zip' AS detail, hour AS period_start, pickup_zip AS pickup_place, dropoff_zip AS dropoff_place,
    trip_distance, fare_amount
FROM by_zip WHERE sharing_zips >= 3
UNION ALL
SELECT 'district', hour, pickup_district, dropoff_district, trip_distance, fare_amount
FROM by_district WHERE sharing_districts >= 3
UNION ALL
SELECT 'city', hour::DATE::TIMESTAMP, NULL, NULL, trip_distance, fare_amount
FROM by_district WHERE sharing_districts < 3
QUALIFY count(DISTINCT trip_id) OVER (PARTITION BY hour::DATE) >= 3
