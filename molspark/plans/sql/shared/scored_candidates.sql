SELECT * FROM $scores SEMI JOIN candidate_labels USING (query_id, db_index)
