-- AUC, by rank sums, of each delivered model within each asset type.
-- Uses: current_model_scores, horizon_labels
WITH ranked AS (
    SELECT *, (rank() OVER g + count() OVER g) / 2 AS mid_rank
    FROM current_model_scores
    JOIN horizon_labels USING (asset_id, horizon_months)
    WHERE asset_type IS NOT NULL
    WINDOW g AS (PARTITION BY model_name, horizon_months, asset_type ORDER BY pof)
)
SELECT
    model_name, horizon_months, asset_type, count() AS assets, sum(label)::BIGINT AS positives,
    (sum(label * mid_rank) - positives * (positives + 1) / 2)
        / nullif(positives * (assets - positives), 0) AS auc
FROM ranked
GROUP BY model_name, horizon_months, asset_type
HAVING count() > 10 AND min(label) < max(label)
