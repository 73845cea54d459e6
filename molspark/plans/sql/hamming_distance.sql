SELECT query_id, db_index, bit_count(differing)::INT AS hamming
FROM $distances SEMI JOIN candidate_labels USING (query_id, db_index)
