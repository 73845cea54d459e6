SELECT row_number() OVER (ORDER BY id NULLS FIRST, smiles NULLS FIRST) - 1 AS db_index, id, smiles
FROM $vendor_text
