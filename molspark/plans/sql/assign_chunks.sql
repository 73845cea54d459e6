SELECT * FROM $loadable_rows
