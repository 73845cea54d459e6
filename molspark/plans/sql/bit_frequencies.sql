WITH vectors AS (
    SELECT 'fingerprint' AS kind, vector FROM $usable_compounds
    UNION ALL
    SELECT 'signature', signature FROM fingerprint_store JOIN $signatures USING (fingerprints)
), positions AS (
    SELECT kind, unnest(range(1024))::INT AS bit_no
    FROM (VALUES ('fingerprint'), ('signature')) AS kinds(kind)
)
SELECT kind, bit_no, count(*) FILTER (get_bit(vector, xor(bit_no, 7)) = 1) AS n_set,
       n_set / nullif(count(vector), 0) AS share
FROM positions LEFT JOIN vectors USING (kind)
GROUP BY kind, bit_no
