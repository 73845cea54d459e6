SELECT db_index, id, smiles
FROM fingerprint_store
WHERE db_index > (SELECT coalesce(max(db_index), -1) FROM index_entries)
