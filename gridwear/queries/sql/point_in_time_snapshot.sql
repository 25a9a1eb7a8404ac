-- Each asset's history at two cutoffs, and whether it then failed.
-- Uses: asset_master, fault_gaps
WITH cutoffs AS (
    SELECT unnest([as_of - 365, as_of - 545])::TIMESTAMP AS r FROM observation_window
), histories AS (
    SELECT
        r, asset_id, asset_type, installed_at,
        count() FILTER (started_at <= r) AS past_faults,
        avg(gap) FILTER (started_at <= r) AS mean_gap,
        coalesce(max(started_at) FILTER (started_at <= r), installed_at) AS quiet_since,
        count() FILTER (started_at > r AND started_at <= r + INTERVAL 365 DAY) AS coming
    FROM asset_master
    JOIN cutoffs ON installed_at <= r
    LEFT JOIN fault_gaps USING (asset_id)
    GROUP BY r, asset_id, asset_type, installed_at
)
SELECT
    r::DATE AS cutoff, asset_id, asset_type, installed_at,
    floor(date_diff('second', installed_at, r) / 86400)::BIGINT AS age_days,
    past_faults,
    coalesce(mean_gap, median(mean_gap) OVER (PARTITION BY r)) AS mtbf_days,
    floor(date_diff('second', quiet_since, r) / 86400)::BIGINT AS days_since_fault,
    (coming > 0)::INT AS label
FROM histories
