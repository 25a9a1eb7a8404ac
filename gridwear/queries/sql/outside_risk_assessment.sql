-- Risk from outside scores, with asset facts and percentile classes.
-- Uses: outside_pairs, asset_master
WITH risks AS (
    SELECT
        asset_id, pof, cof, score AS static_score, asset_type, age_days, fault_count,
        maintenance_count, brand, round_even(pof * cof, 6) AS risk_score
    FROM outside_pairs
    LEFT JOIN (FROM outside_score_intake WHERE score_kind = 'static') USING (asset_id)
    LEFT JOIN asset_master USING (asset_id)
)
SELECT
    *,
    CASE
        WHEN risk_score IS NULL THEN 'Bilinmiyor'
        WHEN risk_score <= quantile_cont(risk_score, 0.5) OVER () THEN 'Düşük'
        WHEN risk_score <= quantile_cont(risk_score, 0.8) OVER () THEN 'Orta'
        WHEN risk_score <= quantile_cont(risk_score, 0.95) OVER () THEN 'Yüksek'
        ELSE 'Kritik'
    END AS risk_class
FROM risks
