SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, db_index)::INT AS rank,
       db_index, score
FROM (
    SELECT query_id, db_index, 10 * common / greatest(9 * query_size + compound_size, 1) AS score
    FROM $scores
)
QUALIFY rank <= 20
