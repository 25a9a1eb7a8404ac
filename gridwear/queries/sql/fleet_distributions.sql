-- Assets per common type, chronic level and risk class.
-- Uses: risk_scores
SELECT
    'asset_type' AS dimension, asset_type AS category, count() AS assets,
    row_number() OVER (ORDER BY count() DESC, asset_type)::INT AS sort_order
FROM risk_scores
WHERE asset_type IS NOT NULL
GROUP BY asset_type
QUALIFY sort_order <= 10
UNION ALL
SELECT
    'chronic_level', chronic_level, count(),
    list_position(['KRITIK', 'YUKSEK', 'ORTA', 'IZLEME', 'NORMAL'], chronic_level)
FROM risk_scores
GROUP BY chronic_level
UNION ALL
SELECT
    'risk_class', risk_class, count(),
    list_position(['Critical', 'High', 'Medium', 'Low', 'Unknown'], risk_class)
FROM risk_scores
GROUP BY risk_class
