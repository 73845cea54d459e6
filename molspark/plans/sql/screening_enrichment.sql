WITH tested AS (
    SELECT campaign_id, db_index, active, max(score) AS score
    FROM $scores JOIN $assay_labels USING (campaign_id, db_index)
    GROUP BY ALL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS n_tested,
           row_number() OVER (PARTITION BY campaign_id ORDER BY score DESC, db_index) AS place
    FROM tested
), contests AS (
    SELECT campaign_id, avg((sign(a.score - i.score) + 1) / 2) AS auc
    FROM tested a JOIN tested i USING (campaign_id)
    WHERE a.active AND NOT i.active
    GROUP BY campaign_id
)
SELECT campaign_id, n_tested, count(*) FILTER (active) AS n_active, auc,
       avg(active::INT) FILTER (place <= ceil(n_tested / 100)) / avg(active::INT) AS enrichment
FROM ranked JOIN contests USING (campaign_id)
GROUP BY campaign_id, n_tested, auc
