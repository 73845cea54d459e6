WITH delivered AS (
    SELECT *
    FROM $parsed_lines ANTI JOIN fingerprint_store USING (id)
    WHERE status = 'ok' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, delivery_id, line_no) = 1
)
SELECT (SELECT coalesce(max(db_index), -1) FROM fingerprint_store)
           + row_number() OVER (ORDER BY received_at, delivery_id, id) AS db_index,
       id, smiles, delivery_id
FROM delivered
