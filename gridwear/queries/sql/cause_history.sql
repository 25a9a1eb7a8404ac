-- Each asset's distinct causes in order of first appearance.
-- Uses: clean_fault_events
SELECT
    asset_id, count(cause) AS cause_count,
    coalesce(string_agg(cause, ', ' ORDER BY first_row), '') AS causes
FROM (SELECT asset_id, cause, min(row_no) AS first_row FROM clean_fault_events GROUP BY ALL)
GROUP BY asset_id
