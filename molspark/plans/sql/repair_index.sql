SELECT shard, count(held) AS n_kept, count(*) - count(held) AS n_added
FROM $usable_compounds
LEFT JOIN (SELECT DISTINCT db_index, true AS held FROM index_entries) USING (db_index)
GROUP BY shard
