SELECT pickup_text, dropoff_text, tpep_pickup_datetime, tpep_dropoff_datetime FROM parsed_text_trips
