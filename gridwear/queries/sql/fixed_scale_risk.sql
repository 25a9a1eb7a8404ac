-- Consequence as a product of factors, and risk classed by fixed limits.
-- Uses: consequence_scores, hazard_ensemble
WITH consequences AS (
    SELECT
        asset_id, m.asset_type,
        CASE m.asset_type WHEN 'Trafo' THEN 8 WHEN 'Kesici' THEN 7 WHEN 'Kablo' THEN 6
            WHEN 'Sigorta' THEN 3 ELSE 5 END
            * voltage_factor * least(1 + log10(greatest(m.customers, 0) + 1) / 4, 2)
            * (1 + repair_minutes / 1440) AS cof
    FROM asset_master m
    JOIN consequence_scores USING (asset_id)
)
SELECT
    asset_id, asset_type, pof_12m, cof, pof_12m * cof AS risk_score,
    CASE WHEN risk_score >= 7 THEN 'KRİTİK' WHEN risk_score >= 5 THEN 'YÜKSEK'
        WHEN risk_score >= 3 THEN 'ORTA' ELSE 'DÜŞÜK' END AS risk_class,
    risk_class = 'KRİTİK' AS urgent, risk_class IN ('KRİTİK', 'YÜKSEK') AS capex,
    risk_class = 'ORTA' AS maintenance
FROM consequences
LEFT JOIN hazard_ensemble USING (asset_id)
