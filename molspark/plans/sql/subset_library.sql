SELECT row_number() OVER (ORDER BY line_no) AS record_no, id, smiles
FROM $vendor_text
QUALIFY record_no <= 1000000
