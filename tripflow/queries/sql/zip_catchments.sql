WITH RECURSIVE favourites AS (
    SELECT pickup_zip, dropoff_zip FROM area_trips GROUP BY pickup_zip, dropoff_zip
    QUALIFY row_number() OVER (PARTITION BY pickup_zip ORDER BY count(*) DESC, dropoff_zip) = 1
), ties AS (
    SELECT pickup_zip AS a, dropoff_zip AS b FROM favourites UNION SELECT dropoff_zip, pickup_zip FROM favourites
), connected(zip, other) AS (
    SELECT zip, zip FROM zip_areas
    UNION
    SELECT zip, b FROM connected JOIN ties ON a = other
)
SELECT zip, min(other) AS catchment, count(*) AS catchment_size FROM connected GROUP BY ALL
