SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, db_index)::INT AS rank,
       db_index, id, smiles, score
FROM $scored_candidates
QUALIFY rank <= 20
