WITH fused AS (
    SELECT * FROM $scores
    WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id, db_index ORDER BY score DESC, query_id) = 1
)
SELECT campaign_id,
       row_number() OVER (PARTITION BY campaign_id ORDER BY score DESC, db_index)::INT AS rank,
       db_index, query_id AS best_query_id, score
FROM fused
QUALIFY rank <= 100
