-- The score for each count of bits set in both and in either. printf rounds the exact double.
SELECT common, either, printf('%.4f', common / greatest(either, 1))::DOUBLE AS score
FROM (SELECT either, unnest(range(either + 1)) AS common FROM range(1025) AS sizes(either))
