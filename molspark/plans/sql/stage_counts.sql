SELECT 'vendor_library' AS stage, count(*) AS n_rows, 7 AS n_cols,
       count(*) FILTER (smiles <> '') AS n_ready
FROM vendor_library
UNION ALL
SELECT 'catalog_rows', count(*), 3, count(DISTINCT db_index) FROM $keyed_rows
UNION ALL
SELECT 'fingerprint_store', count(*), 4, count(*) FILTER (octet_length(fingerprints) = 128)
FROM fingerprint_store
UNION ALL
SELECT 'index_entries', count(*), 2, count(DISTINCT db_index) FROM index_entries
