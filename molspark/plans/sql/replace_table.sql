SELECT floor(db_index / 100000)::BIGINT + 1 AS chunk, count(*) AS n_rows
FROM $loadable_rows
GROUP BY ALL
