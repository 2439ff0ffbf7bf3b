WITH quartiles AS (
    SELECT pickup_zip, dropoff_zip,
        list_sort(list(fare_amount))[ceil(count(*) / 4)::BIGINT] AS q1,
        list_sort(list(fare_amount))[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM finite_trips GROUP BY pickup_zip, dropoff_zip HAVING count(*) >= 12
)
SELECT trip_id, pickup_zip, dropoff_zip, fare_amount, q1, q3
FROM finite_trips JOIN quartiles USING (pickup_zip, dropoff_zip)
WHERE fare_amount > q3 + 3 * (q3 - q1) OR fare_amount < q1 - 3 * (q3 - q1)
