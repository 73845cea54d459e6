SELECT query_id, rank, nullif(id, '') AS "ID", nullif(smiles, '') AS "SMILES", score AS "Score"
FROM $ranked_hits
WHERE rank <= 20
