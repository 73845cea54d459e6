SELECT request_id, rank, db_index, id, score
FROM (SELECT DISTINCT * FROM search_requests) JOIN $ranked_hits USING (query_id)
WHERE rank <= coalesce(k, 20)
