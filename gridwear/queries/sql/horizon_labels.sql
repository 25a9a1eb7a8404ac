-- Whether each asset failed within each horizon, where that is known.
-- Uses: survival_base
SELECT horizon_months, asset_id, asset_type, (duration_days <= 30 * horizon_months)::INT AS label
FROM (SELECT *, unnest([12, 36, 60]) AS horizon_months FROM survival_base)
WHERE event = 1 OR duration_days > 30 * horizon_months
