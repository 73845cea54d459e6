SELECT query_id, rank, db_index, id, smiles, score FROM $ranked_hits WHERE rank <= 20
