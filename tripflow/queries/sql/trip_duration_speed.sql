SELECT trip_id, trip_distance, minutes AS trip_duration_minutes, speed AS avg_speed_mph FROM main_rows
