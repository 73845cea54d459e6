SELECT db_index, s.id, if(op IS NULL, s.smiles, c.smiles) AS smiles,
       if(op IS NOT NULL AND s.smiles IS DISTINCT FROM c.smiles, 'updated', 'kept') AS action
FROM fingerprint_store s LEFT JOIN $latest_changes c USING (id)
WHERE op IS DISTINCT FROM 'withdraw'
UNION ALL
SELECT (SELECT coalesce(max(db_index), -1) FROM fingerprint_store)
           + row_number() OVER (ORDER BY id),
       id, smiles, 'inserted'
FROM $latest_changes ANTI JOIN fingerprint_store USING (id)
WHERE op <> 'withdraw'
