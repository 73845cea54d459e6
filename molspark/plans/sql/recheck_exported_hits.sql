WITH offers AS (
    SELECT DISTINCT id, nullif(smiles, '') AS smiles FROM vendor_library WHERE id <> ''
), facts AS (
    SELECT DISTINCT export_id, id, smiles,
           EXISTS (FROM offers o WHERE o.id = h.id AND o.smiles = h.smiles) AS listed,
           EXISTS (FROM offers o WHERE o.id = h.id) AS id_known,
           (SELECT min(o.id) FROM offers o WHERE o.smiles = h.smiles) AS other_id
    FROM exported_hits h
)
SELECT export_id, id, smiles,
       CASE WHEN listed THEN 'listed'
            WHEN other_id IS NOT NULL THEN 'renamed'
            WHEN id_known THEN 'changed'
            ELSE 'gone' END AS status,
       if(listed, id, other_id) AS current_id
FROM facts
