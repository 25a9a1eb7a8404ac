-- Each asset's quadrant and its position on the map.
-- Uses: risk_scores
SELECT
    asset_id, pof_12m, cof, risk_class, health_class,
    ['unlikely_', 'likely_'][1 + (pof_12m > 0.10)::INT] || ['mild', 'severe'][1 + (cof > 50)::INT]
        AS quadrant,
    coalesce(m.latitude <> 0 AND m.longitude <> 0, false) AS on_map,
    if(on_map, m.latitude, NULL) AS latitude, if(on_map, m.longitude, NULL) AS longitude
FROM risk_scores
JOIN asset_master m USING (asset_id)
