-- Every clean fault with the register's facts on its asset.
-- Uses: clean_fault_events, asset_rollup
SELECT
    e.row_no, e.asset_id, e.started_at, r.asset_id IS NOT NULL AS in_register,
    e.asset_type AS asset_type_x, r.asset_type AS asset_type_y,
    e.installed_at AS installed_at_x, r.installed_at AS installed_at_y,
    r.brand, r.work_order_types
FROM clean_fault_events e
LEFT JOIN (FROM asset_rollup WHERE origin = 'register') r ON e.asset_id = r.asset_id
