WITH cells AS (
    SELECT pickup_hour, pickup_day_of_week AS day, dayname(pickup_date) AS name, count(*) AS rides
    FROM valid_trips GROUP BY ALL
)
SELECT hours.range::INTEGER AS pickup_hour,
    max(if(day = 1, rides, 0)) AS sunday, max(if(day = 2, rides, 0)) AS monday,
    max(if(day = 3, rides, 0)) AS tuesday, max(if(day = 4, rides, 0)) AS wednesday,
    max(if(day = 5, rides, 0)) AS thursday, max(if(day = 6, rides, 0)) AS friday,
    max(if(day = 7, rides, 0)) AS saturday, first(name ORDER BY rides DESC, day) AS peak_day
FROM range(24) hours LEFT JOIN cells ON cells.pickup_hour = hours.range GROUP BY 1
