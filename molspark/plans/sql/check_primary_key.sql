SELECT 'missing' AS problem, NULL::VARCHAR AS key_text, count(*) AS n_rows
FROM $keyed_rows
WHERE coalesce(trim(key_text, ' '), '') = ''
HAVING count(*) > 0
UNION ALL
SELECT 'malformed', key_text, count(*)
FROM $keyed_rows
WHERE db_index IS NULL AND trim(key_text, ' ') <> ''
GROUP BY key_text
UNION ALL
SELECT if(count(DISTINCT (id, smiles)) = 1, 'repeated', 'conflict'), db_index::VARCHAR, count(*)
FROM $keyed_rows
WHERE db_index IS NOT NULL
GROUP BY db_index
HAVING count(*) > 1
