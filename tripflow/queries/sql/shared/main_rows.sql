-- Every row of the main source, valid or not.
SELECT * FROM enriched_rows WHERE source = 'taxi_trips'
