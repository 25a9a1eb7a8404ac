-- The median outage per asset type and overall.
-- Uses: clean_fault_events
SELECT 'type' AS scope, asset_type, count() AS faults, median(outage_minutes) AS median_minutes
FROM clean_fault_events
WHERE asset_type IS NOT NULL
GROUP BY asset_type
UNION ALL
SELECT 'all', 'ALL', count(), median(outage_minutes) FROM clean_fault_events
