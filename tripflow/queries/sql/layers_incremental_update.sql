SELECT * EXCLUDE (source) FROM gold_by_source WHERE source = 'taxi_trips_text' ORDER BY pickup_day_of_week
