SELECT db_index, floor(db_index / 100000)::BIGINT + 1 AS shard FROM fingerprint_store
