SELECT db_index, flags AS vector, list_sum(flags)::INT AS n_set
FROM fingerprint_store JOIN $dense USING (fingerprints)
