SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, db_index)::INT AS rank
FROM $scores
