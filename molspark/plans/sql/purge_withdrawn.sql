WITH withdrawn AS (
    SELECT db_index, op FROM fingerprint_store JOIN $latest_changes USING (id) WHERE op = 'withdraw'
)
SELECT file_no, count(*) AS n_before, count(op) AS n_removed, count(*) - count(op) AS n_after
FROM index_entries LEFT JOIN withdrawn USING (db_index)
GROUP BY file_no
