SELECT *, bit_count(differing)::INT AS hamming,
       row_number() OVER (PARTITION BY query_id, shard ORDER BY hamming, db_index)::INT AS nearness
FROM $distances
QUALIFY nearness <= 20
