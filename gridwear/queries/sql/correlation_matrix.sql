-- Correlations among the numeric features, the lifetime and the failure flag.
-- Uses: design_matrix
WITH variables AS (
    SELECT asset_id, feature, x FROM design_matrix WHERE feature NOT LIKE '%=%'
    UNION ALL
    SELECT asset_id, unnest(['duration_days', 'event']), unnest([duration_days, event])
    FROM survival_base
    UNION ALL
    SELECT '', unnest(['duration_days', 'event']), NULL
)
SELECT
    a.feature AS feature_a, b.feature AS feature_b,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM variables a
JOIN variables b USING (asset_id)
GROUP BY ALL
