SELECT db_index, id, smiles, fingerprints, fingerprints::BIT AS vector,
       floor(db_index / 100000)::BIGINT + 1 AS shard
FROM fingerprint_store
WHERE octet_length(fingerprints) = 128
