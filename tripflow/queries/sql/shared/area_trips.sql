-- The valid trips from one listed area to another.
SELECT * FROM valid_trips
WHERE pickup_zip <> dropoff_zip
    AND pickup_zip IN (SELECT zip FROM zip_areas) AND dropoff_zip IN (SELECT zip FROM zip_areas)
