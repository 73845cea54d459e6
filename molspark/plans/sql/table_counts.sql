SELECT count(*) AS n_rows, 4 AS n_cols FROM fingerprint_store
