-- Every scored pair, with the bits in which the two signatures differ.
WITH encoded AS MATERIALIZED $signatures
SELECT s.*, xor(q.signature, c.signature) AS differing
FROM $scores s
JOIN encoded q ON q.fingerprints = s.query_fingerprint
JOIN encoded c ON c.fingerprints = s.fingerprints
