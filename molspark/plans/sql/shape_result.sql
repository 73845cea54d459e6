SELECT id AS "ID", smiles AS "SMILES", score AS "Score" FROM exported_hits
