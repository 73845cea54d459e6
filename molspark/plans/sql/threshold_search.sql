SELECT query_id, db_index, id, score FROM $scores WHERE score >= 0.7
