SELECT * EXCLUDE (source) FROM silver_by_source WHERE source = 'taxi_trips'
