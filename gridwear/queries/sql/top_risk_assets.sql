-- The 1,000 assets with the highest risk.
-- Uses: risk_scores
SELECT
    asset_id, row_number() OVER (ORDER BY round(risk_score, 9) DESC, asset_id)::INT AS risk_rank,
    asset_type, chronic_level, pof_12m, cof, risk_score, risk_class
FROM risk_scores
QUALIFY risk_rank <= 1000
