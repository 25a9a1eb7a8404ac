-- Survival curves per asset type.
-- Uses: survival_base
WITH counted AS (
    SELECT
        asset_type, duration_days,
        sum(count()) OVER (PARTITION BY asset_type ORDER BY duration_days DESC)::BIGINT AS at_risk,
        count() FILTER (event = 1) AS failures, count() FILTER (event = 0) AS censored
    FROM (FROM survival_base QUALIFY count(asset_type) OVER (PARTITION BY asset_type) >= 5)
    GROUP BY asset_type, duration_days
)
SELECT
    *,
    product(1 - failures / at_risk) OVER (PARTITION BY asset_type ORDER BY duration_days) AS survival
FROM counted
