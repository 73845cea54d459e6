WITH RECURSIVE links AS MATERIALIZED $analog_links, walks(query_id, hops, newest, seen) AS (
    SELECT query_id, 1, list(db_index), list(db_index) FROM $scores WHERE score >= 0.8 GROUP BY 1
    UNION ALL
    SELECT query_id, hops + 1, list(DISTINCT b), seen || list(DISTINCT b)
    FROM (SELECT *, unnest(newest) AS a FROM walks) JOIN links USING (a)
    WHERE b NOT IN seen
    GROUP BY query_id, hops, seen
)
SELECT query_id, db_index, hops, score
FROM (SELECT *, unnest(newest) AS db_index FROM walks) JOIN $scores USING (query_id, db_index)
