SELECT row_number() OVER (ORDER BY db_index DESC, id DESC NULLS LAST, smiles DESC NULLS LAST)::INT
           AS from_end,
       db_index, id, smiles
FROM $keyed_rows
WHERE db_index IS NOT NULL
QUALIFY from_end <= 5
