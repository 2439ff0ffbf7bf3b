WITH series AS (
    SELECT zip, dates.pickup_date, count(trip_id) AS rides, coalesce(sum(fare_amount), 0) AS total_fare
    FROM (SELECT zip, unnest((SELECT list(DISTINCT pickup_date) FROM valid_trips)) AS pickup_date FROM zip_areas) dates
    LEFT JOIN valid_trips trips ON trips.pickup_zip = zip AND trips.pickup_date = dates.pickup_date
    GROUP BY ALL
), spells AS (
    SELECT *, count(*) FILTER (rides > 0) OVER (PARTITION BY zip ORDER BY pickup_date) AS spell FROM series
)
SELECT zip, pickup_date, rides, total_fare,
    (count(*) FILTER (rides = 0) OVER (PARTITION BY zip, spell ORDER BY pickup_date))::INTEGER AS idle_days
FROM spells
