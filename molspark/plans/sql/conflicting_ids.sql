SELECT id, count(DISTINCT structure) AS n_structures, count(*) AS n_rows, min(line_no) AS first_line
FROM (SELECT *, string_split_regex(smiles, '[ \t\r\n]')[1] AS structure FROM vendor_library)
WHERE id <> '' AND structure <> ''
GROUP BY id
HAVING n_structures > 1
