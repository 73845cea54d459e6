WITH held AS (
    SELECT db_index, count(*) AS n, min(file_no) AS first_file FROM index_entries GROUP BY db_index
)
SELECT db_index,
       CASE WHEN s.db_index IS NULL THEN 'unknown'
            WHEN octet_length(fingerprints) IS DISTINCT FROM 128 THEN if(n > 0, 'unusable', NULL)
            WHEN n IS NULL THEN 'missing'
            WHEN n > 1 THEN 'repeated' END AS problem,
       coalesce(n, 0) AS n_entries, first_file
FROM fingerprint_store s FULL JOIN held USING (db_index)
WHERE problem IS NOT NULL
