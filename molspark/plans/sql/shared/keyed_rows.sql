SELECT r.db_index AS key_text,
       CASE WHEN regexp_full_match(r.db_index, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(r.db_index) AS BIGINT) END AS db_index,
       nullif(id, '') AS id,
       nullif(smiles, '') AS smiles
FROM catalog_rows r
