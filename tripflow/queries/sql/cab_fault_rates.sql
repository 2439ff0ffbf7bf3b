WITH cabs AS (
    SELECT cab_id, count(*) AS total_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
        count(*) FILTER (is_valid AND (speed NOT BETWEEN 1 AND 80 OR minutes > 180)) AS implausible_rows
    FROM main_rows WHERE cab_id IS NOT NULL GROUP BY ALL
), rated AS (
    SELECT *, total_rows * sum(invalid_rows + implausible_rows) OVER () / sum(total_rows) OVER () AS expected_faults
    FROM cabs
)
SELECT *, invalid_rows + implausible_rows >= 5
    AND invalid_rows + implausible_rows > expected_faults + 4 * sqrt(expected_faults) AS needs_check
FROM rated
