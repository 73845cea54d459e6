SELECT shard, count(*) AS n_vectors, count(*) AS n_keys,
       min(db_index) AS first_key, max(db_index) AS last_key, 1024 AS dim,
       count(*) OVER () AS n_files, max(max(db_index)) OVER () AS high_water_mark
FROM $usable_compounds
GROUP BY shard
