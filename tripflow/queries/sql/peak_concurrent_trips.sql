WITH events AS (
    SELECT tpep_pickup_datetime AS instant, 1 AS change FROM valid_trips
    UNION ALL
    SELECT tpep_dropoff_datetime, -1 FROM valid_trips
), levels AS (
    SELECT *, (sum(change) OVER (ORDER BY instant))::BIGINT AS level FROM events
)
SELECT instant::DATE AS pickup_date, max(level) AS peak_trips, first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels WHERE change = 1 GROUP BY ALL
