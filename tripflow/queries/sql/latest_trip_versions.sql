SELECT * FROM current_rows
