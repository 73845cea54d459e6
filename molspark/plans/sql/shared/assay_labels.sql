SELECT campaign_id, db_index, bool_or(active) AS active
FROM assay_results
WHERE active IS NOT NULL
GROUP BY ALL
