-- Each asset's totals over the accepted reports.
-- Uses: stream_fault_intake
SELECT
    asset_id, count() AS fault_count, min(started_at) AS first_fault_at,
    max(started_at) AS last_fault_at, sum(outage_minutes) AS outage_minutes,
    max(customers) AS max_customers, last(cause ORDER BY started_at, row_no) AS last_cause
FROM stream_fault_intake
WHERE status = 'accepted'
GROUP BY asset_id
