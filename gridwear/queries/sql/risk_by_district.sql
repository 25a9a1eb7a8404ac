-- Assets in each risk class, and total risk, per city and district.
-- Uses: risk_scores
SELECT
    city, district, count() AS assets,
    count() FILTER (risk_class = 'Critical') AS critical_assets,
    count() FILTER (risk_class = 'High') AS high_assets,
    count() FILTER (risk_class = 'Medium') AS medium_assets,
    count() FILTER (risk_class = 'Low') AS low_assets,
    count() FILTER (risk_class = 'Unknown') AS unknown_assets,
    count() FILTER (risk_class = 'Critical' AND chronic_level IN ('KRITIK', 'YUKSEK'))
        AS urgent_assets,
    sum(risk_score) AS total_risk, avg(health_score) AS mean_health
FROM risk_scores
JOIN asset_master m USING (asset_id)
GROUP BY ALL
