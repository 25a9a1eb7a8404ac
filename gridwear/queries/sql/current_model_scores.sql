-- The newest usable delivered probability per asset, model and horizon.
FROM (
    SELECT
        lower(regexp_replace(asset_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS asset_id,
        model_name,
        unnest([3, 6, 12, 24, 36, 60]) AS horizon_months,
        unnest([pof_3m, pof_6m, pof_12m, pof_24m, pof_36m, pof_60m]) AS pof,
        scored_at
    FROM model_scores
)
WHERE asset_id <> '' AND pof BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY asset_id, model_name, horizon_months ORDER BY scored_at DESC, pof DESC
) = 1
