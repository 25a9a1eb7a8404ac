-- Every asset with each of its faults, or with none, and the end of the log.
-- Uses: asset_master, observation_window
SELECT
    asset_id, e.started_at, e.cause,
    (SELECT last_start FROM observation_window) AS log_end,
    (SELECT as_of::TIMESTAMP FROM observation_window) AS midnight
FROM asset_master
LEFT JOIN clean_fault_events e USING (asset_id)
