WITH earlier AS (
    SELECT id, coalesce(list(smiles) FILTER (smiles <> ''), []) AS structures
    FROM catalog_rows WHERE id <> '' GROUP BY id
), later AS (
    SELECT id, coalesce(list(smiles) FILTER (smiles <> ''), []) AS structures
    FROM vendor_library WHERE id <> '' GROUP BY id
), compared AS (
    SELECT id,
           CASE WHEN e.structures IS NULL THEN 'added'
                WHEN l.structures IS NULL THEN 'removed'
                ELSE 'changed' END AS status,
           list_min([s FOR s IN e.structures IF s NOT IN coalesce(l.structures, [])]) AS old_smiles,
           list_min([s FOR s IN l.structures IF s NOT IN coalesce(e.structures, [])]) AS new_smiles
    FROM earlier e FULL JOIN later l USING (id)
)
SELECT * FROM compared WHERE status <> 'changed' OR coalesce(old_smiles, new_smiles) IS NOT NULL
