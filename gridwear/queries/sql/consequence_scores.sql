-- Each asset's consequence of failure from 1 to 100.
-- Uses: nameplate_ratings, repair_time
WITH factors AS (
    SELECT
        asset_id, asset_type,
        CASE asset_type WHEN 'Trafo' THEN 50000 WHEN 'Pano' THEN 25000 WHEN 'Ayırıcı' THEN 15000
            WHEN 'Hat' THEN 10000 WHEN 'Direk' THEN 3000 ELSE 5000 END::DOUBLE AS base_cost,
        CASE WHEN voltage_kv > 30 THEN 2 WHEN voltage_kv > 1 THEN 1.5 ELSE 1 END::DOUBLE
            AS voltage_factor,
        base_cost * voltage_factor AS cof_financial,
        greatest(customers, 1) AS customers,
        coalesce(median_minutes, (SELECT median_minutes FROM repair_time WHERE scope = 'all'))
            AS repair_minutes,
        if(urban_mv > 0, 1.5, 1)::DOUBLE AS env_factor
    FROM asset_master
    JOIN nameplate_ratings USING (asset_id)
    LEFT JOIN (FROM repair_time WHERE scope = 'type') USING (asset_type)
), shifted AS (
    SELECT
        *,
        cof_financial - min(cof_financial) OVER () AS f,
        ln(1 + cof_operational) - min(ln(1 + cof_operational)) OVER () AS o
    FROM (SELECT *, customers * repair_minutes * env_factor AS cof_operational FROM factors)
)
SELECT
    * EXCLUDE (f, o),
    1 + 99 * (f / greatest(max(f) OVER (), 1e-300)) AS financial_score,
    1 + 99 * (o / greatest(max(o) OVER (), 1e-300)) AS operational_score,
    0.7 * operational_score + 0.3 * financial_score AS cof
FROM shifted
