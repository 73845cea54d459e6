WITH split AS (
    SELECT DISTINCT delivery_id, line_no, received_at,
           string_split(regexp_replace(line, '\r\z', ''), chr(9)) AS fields
    FROM delivery_lines
), headers AS (
    SELECT delivery_id, fields AS header,
           list_position([regexp_full_match(f, '[Ii][Dd]') FOR f IN fields], true) AS id_at,
           list_position([regexp_full_match(f, '[Ss][Mm][Ii][Ll][Ee][Ss]') FOR f IN fields], true)
               AS smiles_at
    FROM split
    WHERE line_no = 1
)
SELECT delivery_id, line_no, received_at,
       CASE WHEN id_at IS NULL OR smiles_at IS NULL THEN 'no_header'
            WHEN fields = header THEN 'repeated_header'
            WHEN len(fields) <> len(header) THEN 'bad_width'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN nullif(fields[id_at], '') END AS id,
       CASE WHEN status = 'ok' THEN nullif(fields[smiles_at], '') END AS smiles
FROM split LEFT JOIN headers USING (delivery_id)
WHERE line_no <> 1
