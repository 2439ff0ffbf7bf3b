WITH fares AS (
    SELECT date_trunc('week', pickup_date)::DATE AS week, fare_amount FROM finite_trips
), compared AS (
    SELECT week AS week_start, fare_amount, 1 AS current, 0 AS previous FROM fares
    UNION ALL
    SELECT week + 7, fare_amount, 0, 1 FROM fares
), shares AS (
    SELECT week_start, sum(current) OVER whole AS trips, sum(previous) OVER whole AS previous_trips,
        abs(sum(current) OVER up_to / trips - sum(previous) OVER up_to / previous_trips) AS gap
    FROM compared
    WINDOW whole AS (PARTITION BY week_start), up_to AS (PARTITION BY week_start ORDER BY fare_amount)
)
SELECT week_start, trips::BIGINT AS trips, previous_trips::BIGINT AS previous_trips, max(gap) AS ks_distance
FROM shares WHERE trips > 0 AND previous_trips > 0 GROUP BY ALL
