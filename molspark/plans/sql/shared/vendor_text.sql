-- The vendor's records as a tab-separated file can hold them.
SELECT line_no,
       nullif(regexp_replace(id, '[\t\r\n]', ' ', 'g'), '') AS id,
       nullif(regexp_replace(smiles, '[\t\r\n]', ' ', 'g'), '') AS smiles
FROM vendor_library
