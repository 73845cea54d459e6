SELECT id, change_id, changed_at, op <> 'withdraw' AS available,
       if(available, smiles, NULL) AS smiles, n_changes
FROM $latest_changes
