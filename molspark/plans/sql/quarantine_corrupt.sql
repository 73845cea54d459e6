SELECT db_index, id,
       CASE WHEN n_bytes = 0 THEN 'empty' WHEN n_bytes < 128 THEN 'short' ELSE 'long' END AS reason,
       n_bytes
FROM (SELECT *, octet_length(fingerprints)::INT AS n_bytes FROM fingerprint_store)
WHERE n_bytes <> 128
