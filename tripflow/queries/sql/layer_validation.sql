SELECT 'bronze' AS layer, count(*) AS row_count, count(*) FILTER (is_valid) AS valid_trips,
    count(*) FILTER (NOT is_valid) AS bad_rows,
    round(coalesce(sum(fare_amount) FILTER (is_valid), 0), 2) AS valid_fare
FROM main_rows
UNION ALL
SELECT 'silver', count(*), count(*), 0, round(coalesce(sum(fare_amount), 0), 2) FROM valid_trips
UNION ALL
SELECT 'gold', count(*), coalesce(sum(total_rides), 0)::BIGINT, 0, round(coalesce(sum(total_fare), 0), 2)
FROM gold_by_source WHERE source = 'taxi_trips'
