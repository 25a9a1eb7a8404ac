-- Faults per calendar year and month.
-- Uses: clean_fault_events
SELECT
    grain, date_trunc(grain, started_at)::DATE AS period_start, count() AS faults,
    count(DISTINCT asset_id) AS failed_assets, sum(outage_minutes) AS outage_minutes
FROM (SELECT *, unnest(['year', 'month']) AS grain FROM clean_fault_events)
GROUP BY ALL
