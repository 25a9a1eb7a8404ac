-- The risk from outside scores per asset type.
-- Uses: outside_risk_assessment
SELECT
    asset_type, count() AS row_count, avg(risk_score) AS mean_risk, median(risk_score) AS median_risk,
    min(risk_score) AS min_risk, max(risk_score) AS max_risk
FROM outside_risk_assessment
WHERE asset_type IS NOT NULL
GROUP BY asset_type
