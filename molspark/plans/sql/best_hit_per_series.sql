SELECT query_id, series, first(db_index ORDER BY score DESC, db_index) AS db_index,
       max(score) AS score, count(*) FILTER (score >= 0.5) AS n_close
FROM $scores JOIN (SELECT DISTINCT id, smiles, series FROM vendor_library) USING (id, smiles)
WHERE series IS NOT NULL
GROUP BY query_id, series
