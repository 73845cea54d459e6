SELECT x.campaign_id, a AS active_key, first(b ORDER BY score DESC, b) AS inactive_key,
       max(score) AS score, count(*) AS n_inactive
FROM $analog_links
JOIN $assay_labels x ON x.db_index = a AND x.active
JOIN $assay_labels y ON y.db_index = b AND NOT y.active AND y.campaign_id = x.campaign_id
GROUP BY x.campaign_id, a
