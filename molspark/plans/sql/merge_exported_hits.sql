SELECT query_smiles,
       row_number() OVER (
           PARTITION BY query_smiles
           ORDER BY score DESC, export_id, id NULLS LAST, smiles NULLS LAST
       )::INT AS rank,
       export_id, id, smiles, score
FROM exported_hits
WHERE query_smiles <> '' AND isfinite(score) AND score BETWEEN 0 AND 1
QUALIFY rank <= 20
