SELECT query_id, db_index, common / greatest(either, 1) AS similarity FROM $scored_candidates
