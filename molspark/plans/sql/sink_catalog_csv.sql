SELECT db_index::VARCHAR AS db_index, nullif(id, '') AS id, nullif(smiles, '') AS smiles
FROM fingerprint_store
