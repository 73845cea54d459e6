SELECT db_index, id, smiles FROM $usable_compounds
