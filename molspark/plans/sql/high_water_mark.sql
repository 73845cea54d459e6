SELECT coalesce(max(db_index), -1) AS last_key FROM index_entries
