SELECT * FROM $last_rows
