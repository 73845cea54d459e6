SELECT query_id, permille, scores[(len(scores) * permille + 999) // 1000] AS score
FROM (
    SELECT query_id, list(score ORDER BY score) AS scores, unnest([500, 900, 990, 999]) AS permille
    FROM $scores
    GROUP BY query_id
)
