SELECT query_id, shard, nearness AS rank, db_index, hamming FROM $probed
