-- The accepted reports per month and asset type.
-- Uses: stream_fault_intake
SELECT
    date_trunc('month', started_at)::DATE AS month_start, coalesce(asset_type, 'Unknown') AS asset_type,
    count() AS faults, sum(outage_minutes) AS outage_minutes
FROM stream_fault_intake
WHERE status = 'accepted'
GROUP BY ALL
