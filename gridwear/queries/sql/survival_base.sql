-- Each asset's time to its first fault.
-- Uses: asset_master
WITH lives AS (
    SELECT
        *,
        floor(date_diff(
            'second', installed_at, coalesce(first_fault_at, max(last_fault_at) OVER ())
        ) / 86400)::BIGINT AS lifetime
    FROM asset_master
)
SELECT
    asset_id, asset_type, installed_at, first_fault_at, has_failed AS event,
    least(lifetime, 21900) AS duration_days, lifetime > 21900 AS capped,
    lifetime / 365.25 AS uncapped_years
FROM lives
WHERE lifetime >= 1
