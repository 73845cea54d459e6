SELECT query_id, shard,
       row_number() OVER (PARTITION BY query_id, shard ORDER BY score DESC, db_index)::INT AS rank,
       db_index, score
FROM $probed
