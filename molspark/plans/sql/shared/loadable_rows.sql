SELECT db_index, id, smiles, floor(db_index / 100000)::BIGINT + 1 AS chunk
FROM $keyed_rows
WHERE db_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY db_index ORDER BY id NULLS LAST, smiles NULLS LAST) = 1
