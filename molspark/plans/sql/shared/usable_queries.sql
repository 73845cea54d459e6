SELECT query_id, campaign_id, query_fingerprint, query_fingerprint::BIT AS vector
FROM search_queries
WHERE octet_length(query_fingerprint) = 128
