WITH eligible AS (
    SELECT id, smiles FROM vendor_library
    WHERE mw > 0 AND mw <= 500 AND isfinite(logp) AND logp <= 5
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, db_index)::INT AS rank,
       db_index, id, score
FROM $scores SEMI JOIN eligible USING (id, smiles)
QUALIFY rank <= 20
