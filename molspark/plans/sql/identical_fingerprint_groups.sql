SELECT min(db_index) AS first_key, count(*) AS n_compounds, bit_count(vector)::INT AS n_set,
       count(DISTINCT id) AS n_ids, count(DISTINCT smiles) AS n_smiles
FROM $usable_compounds
GROUP BY vector
HAVING count(*) > 1
