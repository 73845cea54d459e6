SELECT *, (SELECT coalesce(max(db_index), -1) FROM index_entries) AS resumed_after
FROM $index_rows
WHERE db_index > resumed_after
