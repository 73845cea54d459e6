SELECT id, smiles FROM $vendor_text
