SELECT query_id, db_index, id FROM $scored_candidates
