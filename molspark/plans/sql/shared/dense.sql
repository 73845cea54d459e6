-- The 1024 zeros and ones of each fingerprint in use. BIT counts from a byte's highest bit.
SELECT fingerprints, [get_bit(vector, xor(i, 7)::INT)::FLOAT FOR i IN range(1024)] AS flags
FROM (
    SELECT fingerprints, vector FROM $usable_compounds
    UNION
    SELECT query_fingerprint, vector FROM $usable_queries
)
