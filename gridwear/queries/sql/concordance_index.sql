-- Each delivered model's concordance, by looking at every pair.
-- Uses: current_model_scores, survival_base
WITH scored AS (
    FROM current_model_scores JOIN survival_base USING (asset_id) WHERE horizon_months = 12
), pairs AS (
    SELECT
        model_name, count() AS comparable, count() FILTER (a.pof > b.pof) AS concordant,
        count() FILTER (a.pof = b.pof) AS tied
    FROM scored a
    JOIN scored b USING (model_name)
    WHERE a.event = 1
        AND (b.duration_days > a.duration_days OR b.duration_days = a.duration_days AND b.event = 0)
    GROUP BY model_name
)
SELECT
    model_name, assets, coalesce(comparable, 0) AS comparable_pairs,
    coalesce(concordant, 0) AS concordant_pairs, coalesce(tied, 0) AS tied_pairs,
    (concordant + tied / 2) / comparable AS concordance
FROM (SELECT model_name, count() AS assets FROM scored GROUP BY model_name)
LEFT JOIN pairs USING (model_name)
