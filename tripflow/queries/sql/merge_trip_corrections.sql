SELECT * EXCLUDE (last_change_id) FROM corrected_rows
