-- Each asset's mean time between failures.
-- Uses: chronic_facts, fault_gaps
SELECT
    asset_id, fault_count, avg(gap) AS mtbf_days,
    exposure_days / nullif(fault_count, 0) AS operating_mtbf_days
FROM chronic_facts
LEFT JOIN fault_gaps USING (asset_id)
GROUP BY ALL
