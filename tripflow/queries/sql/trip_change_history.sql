WITH versions AS (
    SELECT trip_id, 0 AS version, NULL::BIGINT AS change_id, 'source' AS change_type, fare_amount,
        NULL::TIMESTAMP AS valid_from
    FROM current_rows
    UNION ALL
    SELECT trip_id, (row_number() OVER (PARTITION BY trip_id ORDER BY changed_at, change_id))::INTEGER,
        change_id, change_type, if(change_type = 'delete', NULL, fare_amount), changed_at
    FROM (SELECT DISTINCT * FROM effective_changes)
)
SELECT *, lead(valid_from) OVER (PARTITION BY trip_id ORDER BY version) AS valid_to,
    version = max(version) OVER (PARTITION BY trip_id) AND change_type <> 'delete' AS is_live
FROM versions
