SELECT DISTINCT query_id, db_index, id, smiles
FROM candidate_labels JOIN fingerprint_store USING (db_index)
