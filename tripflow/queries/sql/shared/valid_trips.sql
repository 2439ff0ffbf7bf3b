-- The valid trips of the main source.
SELECT * FROM main_rows WHERE is_valid
