SELECT * EXCLUDE (source) FROM gold_by_source WHERE source = 'taxi_trips' ORDER BY pickup_day_of_week
