SELECT CASE source WHEN 'taxi_trips' THEN 'prod' WHEN 'taxi_trips_text' THEN 'staging' ELSE 'dev' END AS target,
    * EXCLUDE (source)
FROM gold_by_source
