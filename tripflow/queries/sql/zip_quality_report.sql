WITH sides AS (
    SELECT 'pickup' AS side, raw_pickup_zip AS raw, pickup_zip AS clean FROM main_rows
    UNION ALL
    SELECT 'dropoff', raw_dropoff_zip, dropoff_zip FROM main_rows
), counted AS (
    SELECT side, raw, CASE
        WHEN raw IS NULL THEN 'missing'
        WHEN clean IS NULL THEN 'rejected'
        WHEN clean NOT IN (SELECT zip FROM zip_areas) THEN 'unlisted'
        WHEN clean <> raw THEN 'repaired'
        ELSE 'ok' END AS status, count(*) AS n
    FROM sides GROUP BY ALL
)
SELECT side, status, sum(n)::BIGINT AS row_count, count(raw) AS distinct_values,
    first(raw ORDER BY n DESC, raw) AS top_value
FROM counted GROUP BY ALL
