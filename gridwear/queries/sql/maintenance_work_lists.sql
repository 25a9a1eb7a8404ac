-- The four work lists with their ranks.
-- Uses: risk_scores
WITH entries AS (
    SELECT 'urgent' AS list_name, risk_score AS priority, * FROM risk_scores
    WHERE risk_class = 'Critical' AND chronic_level IN ('KRITIK', 'YUKSEK')
    UNION ALL
    SELECT 'capex', risk_score, * FROM risk_scores
    WHERE asset_type = 'Trafo' AND risk_class IN ('Critical', 'High')
    UNION ALL
    SELECT 'inspection', pof_12m, * FROM risk_scores
    WHERE pof_12m > 0.10 AND risk_class IN ('Low', 'Medium')
    UNION ALL
    SELECT 'data_audit', NULL, * FROM risk_scores
    WHERE risk_class = 'Critical' AND customers <= 1
)
SELECT
    list_name, asset_id,
    if(list_name = 'data_audit', NULL,
        row_number() OVER (PARTITION BY list_name ORDER BY round(priority, 9) DESC, asset_id)
    ) AS list_rank,
    e.asset_type, chronic_level, e.customers, pof_12m, risk_score, risk_class, latitude, longitude
FROM entries e
JOIN asset_master USING (asset_id)
