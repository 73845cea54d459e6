SELECT db_index, shard, lower(hex(signature::BLOB)) AS signature
FROM $usable_compounds JOIN $signatures USING (fingerprints)
