-- One record per asset; the fault log's wins.
-- Uses: asset_rollup, observation_window
WITH chosen AS (
    SELECT *, coalesce(last_fault_at, (SELECT last_start FROM observation_window)) AS aged_at
    FROM asset_rollup
    QUALIFY origin = min(origin) OVER (PARTITION BY asset_id)
)
SELECT
    * EXCLUDE (origin, aged_at) REPLACE (
        if(count(asset_type) OVER (PARTITION BY asset_type) BETWEEN 1 AND 29, 'Diger', asset_type)
            AS asset_type,
        coalesce(customers, -1) AS customers
    ),
    (latitude IS NOT NULL)::INT AS location_known,
    if(aged_at < installed_at, 0, floor(date_diff('second', installed_at, aged_at) / 86400)::BIGINT)
        AS age_days,
    (fault_count > 0)::INT AS has_failed
FROM chosen
