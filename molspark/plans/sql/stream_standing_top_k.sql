SELECT query_id, rank, db_index, id, score FROM $ranked_hits WHERE rank <= 20
