WITH lags AS (
    SELECT tpep_dropoff_datetime::DATE AS dropoff_date, epoch_us(received_at) // 1000000 - dropoff_second AS lag
    FROM valid_trips
)
SELECT dropoff_date, count(*) AS trips, count(*) FILTER (lag < 0) AS early,
    count(*) FILTER (lag >= 0 AND lag <= 3600) AS within_hour,
    count(*) FILTER (lag > 3600 AND lag <= 86400) AS within_day,
    count(*) FILTER (lag > 86400) AS later, max(lag) AS max_lag_seconds
FROM lags GROUP BY ALL
