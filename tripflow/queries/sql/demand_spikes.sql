WITH service AS (
    SELECT pickup_day_of_week, count(DISTINCT pickup_date) AS dates FROM valid_trips GROUP BY ALL
), usual AS (
    SELECT pickup_zip, pickup_day_of_week, pickup_hour, count(*) / dates AS expected_rides
    FROM valid_trips JOIN service USING (pickup_day_of_week)
    GROUP BY pickup_zip, pickup_day_of_week, pickup_hour, dates
)
SELECT pickup_zip, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS rides, expected_rides
FROM valid_trips JOIN usual USING (pickup_zip, pickup_day_of_week, pickup_hour)
GROUP BY ALL HAVING rides >= 3 AND rides > expected_rides + 4 * sqrt(expected_rides)
