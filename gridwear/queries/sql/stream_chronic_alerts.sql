-- Each asset's earliest three faults within 90 days.
-- Uses: stream_fault_intake
WITH bursts AS (
    SELECT asset_id, started_at, min(started_at) OVER recent AS opened_at
    FROM stream_fault_intake
    WHERE status = 'accepted'
    WINDOW recent AS (PARTITION BY asset_id ORDER BY epoch(started_at) RANGE 90 * 86400 - 1 PRECEDING)
    QUALIFY count() OVER recent >= 3
)
SELECT asset_id, min(started_at) AS alert_at, arg_min(opened_at, started_at) AS burst_started_at
FROM bursts
GROUP BY asset_id
