-- The executive summary.
-- Uses: chronic_master
SELECT
    count() AS assets,
    count() FILTER (chronic_level <> 'NORMAL') AS chronic_assets,
    100 * chronic_assets / greatest(assets, 1) AS chronic_pct,
    coalesce(sum(flag_critical), 0)::BIGINT AS critical_assets,
    coalesce(sum(flag_high), 0)::BIGINT AS high_assets,
    coalesce(sum(flag_medium), 0)::BIGINT AS medium_assets,
    min(first_fault_at)::DATE AS data_start,
    max(last_fault_at)::DATE AS data_end,
    least(assets, 100) AS top_pof_rows,
    assets AS prediction_rows
FROM chronic_master
