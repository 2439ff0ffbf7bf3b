SELECT date_trunc('hour', received_at) AS window_start, count(*) AS total_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows, rejected_rows / total_rows AS reject_rate,
    rejected_rows >= 3 AND rejected_rows * 10 > total_rows AS alert
FROM main_rows GROUP BY 1
