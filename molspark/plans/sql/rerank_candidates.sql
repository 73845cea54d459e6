SELECT query_id, file_no,
       row_number() OVER (PARTITION BY query_id, file_no ORDER BY score DESC, db_index)::INT
           AS rank,
       db_index, score
FROM (SELECT DISTINCT * FROM candidate_labels) JOIN $scores USING (query_id, db_index)
QUALIFY rank <= 20
