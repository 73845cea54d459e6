SELECT file_no, count(*) AS n_vectors, count(DISTINCT db_index) AS n_keys,
       min(db_index) AS first_key, max(db_index) AS last_key, 1024 AS dim,
       count(*) OVER () AS n_files, max(max(db_index)) OVER () AS high_water_mark
FROM index_entries
GROUP BY file_no
