-- Every clean fault with the whole days since its asset's previous one.
-- Uses: clean_fault_events
SELECT
    asset_id, started_at,
    floor(date_diff(
        'second', lag(started_at) OVER (PARTITION BY asset_id ORDER BY started_at), started_at
    ) / 86400) AS gap
FROM clean_fault_events
