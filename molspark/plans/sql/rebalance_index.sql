SELECT db_index, shard AS old_shard, p // 100000 + 1 AS new_shard, (p % 100000)::INT AS slot
FROM (SELECT *, row_number() OVER (ORDER BY db_index) - 1 AS p FROM $usable_compounds)
