WITH keys AS (
    SELECT db_index,
           bool_or(c.db_index IS NOT NULL) AS listed,
           bool_or(s.db_index IS NOT NULL) AS stored,
           bool_or(coalesce(c.id, '') = coalesce(s.id, '')
                   AND coalesce(c.smiles, '') = coalesce(s.smiles, '')) AS agree
    FROM $keyed_rows c FULL JOIN fingerprint_store s USING (db_index)
    WHERE db_index IS NOT NULL
    GROUP BY 1
)
SELECT floor(db_index / 100000)::BIGINT + 1 AS chunk,
       count(*) FILTER (listed) AS n_catalog,
       count(*) FILTER (stored) AS n_stored,
       count(*) FILTER (NOT stored) AS n_missing,
       count(*) FILTER (NOT listed) AS n_extra,
       count(*) FILTER (listed AND stored AND NOT agree) AS n_differing
FROM keys
GROUP BY chunk
