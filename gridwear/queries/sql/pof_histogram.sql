-- The probability of failure in 50 bins per horizon.
-- Uses: hazard_ensemble
WITH pofs AS (
    SELECT horizon_months, 'cox' AS score_source, pof
    FROM current_model_scores
    WHERE model_name = 'cox' AND horizon_months IN (3, 6, 24)
    UNION ALL
    SELECT 12, 'ensemble', pof_12m FROM hazard_ensemble WHERE pof_12m IS NOT NULL
), ranged AS (
    SELECT
        *, min(pof) OVER h AS low, (max(pof) OVER h - min(pof) OVER h) / 50 AS width,
        median(pof) OVER h AS median_pof
    FROM pofs
    WINDOW h AS (PARTITION BY horizon_months)
)
SELECT
    horizon_months, bin_no::INT AS bin_no, score_source,
    low + (bin_no - 1) * width AS lower_edge, low + bin_no * width AS upper_edge,
    count() FILTER (width = 0 OR least(1 + floor((pof - low) / width + 1e-9), 50) = bin_no) AS assets,
    median_pof
FROM (SELECT *, unnest(generate_series(1, if(width > 0, 50, 1))) AS bin_no FROM ranged)
GROUP BY horizon_months, bin_no, score_source, low, width, median_pof
