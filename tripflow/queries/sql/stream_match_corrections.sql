SELECT trip_id, change_id, change_type, trip.fare_amount AS old_fare, change.fare_amount AS new_fare,
    epoch_us(changed_at) // 1000000 - epoch_us(received_at) // 1000000 AS delay_seconds
FROM raw_trips trip JOIN effective_changes change USING (trip_id)
WHERE changed_at BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 7 DAY
