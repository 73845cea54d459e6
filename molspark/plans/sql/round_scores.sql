SELECT query_id, db_index, score FROM $scored_candidates
