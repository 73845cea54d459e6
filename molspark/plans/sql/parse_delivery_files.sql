SELECT delivery_id, line_no, status, id, smiles FROM $parsed_lines
