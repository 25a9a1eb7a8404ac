-- Three separate signs of a chronic asset.
-- Uses: chronic_facts
WITH counted AS (
    SELECT
        asset_id, started_at,
        count() OVER (
            PARTITION BY asset_id ORDER BY epoch(started_at) RANGE 90 * 86400 - 1 PRECEDING
        ) AS n
    FROM clean_fault_events
), peaks AS (
    FROM counted QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY n DESC, started_at) = 1
)
SELECT
    asset_id, coalesce(n, 0) AS max_faults_90d, started_at AS peak_at,
    max_faults_90d >= 3 AS flag_90d, faults_365d >= 3 AS flag_12m,
    coalesce(annual_rate >= 1.5, false) AS flag_rate
FROM chronic_facts
LEFT JOIN peaks USING (asset_id)
