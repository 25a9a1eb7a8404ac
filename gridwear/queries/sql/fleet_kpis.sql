-- Headline figures for the fleet.
-- Uses: risk_scores, survival_base
SELECT
    count() AS assets,
    count() FILTER (risk_class = 'Critical') AS critical_assets,
    critical_assets / nullif(assets, 0) AS critical_share,
    count() FILTER (risk_class = 'Critical' AND chronic_level IN ('KRITIK', 'YUKSEK')) AS urgent_assets,
    count() FILTER (chronic_level <> 'NORMAL') AS chronic_assets,
    avg(health_score) AS mean_health,
    (SELECT avg(age_days) FROM asset_master) AS mean_age_days,
    (SELECT median(age_days) FROM asset_master) AS median_age_days,
    (SELECT avg(event) FROM survival_base) AS event_rate
FROM risk_scores
