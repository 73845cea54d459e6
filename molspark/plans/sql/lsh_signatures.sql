SELECT db_index, signature FROM $index_rows
