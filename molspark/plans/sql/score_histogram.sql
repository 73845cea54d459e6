SELECT query_id, (20 * common // greatest(either, 1))::INT AS bin, count(*) AS n_compounds,
       sum(count(*)) OVER (PARTITION BY query_id ORDER BY bin DESC)::BIGINT AS n_at_least
FROM $scores
GROUP BY query_id, bin
