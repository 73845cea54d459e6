WITH firsts AS (SELECT min(db_index) FROM $usable_compounds GROUP BY fingerprints)
SELECT a AS key_a, b AS key_b, score
FROM $analog_links
WHERE a < b AND a IN (FROM firsts) AND b IN (FROM firsts)
