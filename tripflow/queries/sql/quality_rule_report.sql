SELECT received_at::DATE AS received_date, count(*) AS total_rows, count(*) FILTER (len(failed) = 0) AS valid_rows,
    count(*) FILTER ('fare' IN failed) AS failed_fare,
    count(*) FILTER ('distance' IN failed) AS failed_distance,
    count(*) FILTER ('duration' IN failed) AS failed_duration,
    count(*) FILTER ('pickup' IN failed) AS failed_pickup,
    count(*) FILTER ('dropoff' IN failed) AS failed_dropoff,
    count(*) FILTER ('order' IN failed) AS failed_order,
    count(*) FILTER (len(failed) > 1) AS multi_failure_rows
FROM checked_rows GROUP BY ALL
