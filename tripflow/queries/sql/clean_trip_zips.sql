SELECT trip_id, raw_pickup_zip, raw_dropoff_zip, pickup_zip, dropoff_zip FROM main_rows
