-- The assets at each test cutoff of the walk-forward validation, with their faults and outcome.
-- Uses: asset_master
WITH cutoffs AS (
    SELECT first_start, unnest([as_of - 365 * n FOR n IN [1, 2, 3, 4]])::TIMESTAMP AS r
    FROM observation_window
), outcomes AS (
    SELECT
        r::DATE AS cutoff, asset_id,
        count() FILTER (started_at <= r) AS past_faults,
        (count() FILTER (started_at > r AND started_at <= r + INTERVAL 365 DAY) > 0)::INT AS label
    FROM asset_master
    JOIN cutoffs ON installed_at <= r AND r >= first_start + INTERVAL 731 DAY
    LEFT JOIN (SELECT asset_id, started_at FROM clean_fault_events) USING (asset_id)
    GROUP BY r, asset_id
), mixed AS (
    SELECT cutoff FROM outcomes GROUP BY cutoff HAVING min(label) < max(label)
)
SELECT * FROM outcomes WHERE cutoff IN (FROM mixed) AND cutoff - 365 IN (FROM mixed)
