WITH wanted AS (
    SELECT query_id, count(*)::INT AS n_wanted, min(score) AS cutoff
    FROM $ranked_hits WHERE rank <= 20 GROUP BY query_id
), probes AS (
    SELECT query_id, num_bits, score,
           row_number() OVER (
               PARTITION BY query_id, num_bits, shard
               ORDER BY bit_count((differing::BLOB)[1:num_bits // 8]::BIT), db_index
           ) AS nearness
    FROM (SELECT *, unnest([128, 256, 1024]) AS num_bits FROM $distances)
)
SELECT query_id, num_bits, per_shard, n_wanted,
       least(count(*) FILTER (nearness <= per_shard AND score >= cutoff), n_wanted)::INT AS n_found,
       n_found / n_wanted AS recall
FROM (SELECT *, unnest([5, 20, 100]) AS per_shard FROM probes) JOIN wanted USING (query_id)
GROUP BY query_id, num_bits, per_shard, n_wanted
