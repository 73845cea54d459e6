-- Every two different compounds that score at least 0.8, in both directions.
SELECT a, b, score
FROM (
    SELECT x.db_index AS a, y.db_index AS b,
           bit_count(x.vector & y.vector) AS common, bit_count(x.vector | y.vector) AS either
    FROM $usable_compounds x, $usable_compounds y
)
JOIN $rounded_scores USING (common, either)
WHERE a <> b AND score >= 0.8
