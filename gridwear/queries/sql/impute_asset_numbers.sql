-- Three numeric attributes with their gaps filled.
-- Uses: asset_master
SELECT
    asset_id,
    coalesce(m.kva, median(m.kva) OVER (), 0) AS kva,
    coalesce(m.days_since_maintenance, avg(m.days_since_maintenance) OVER (), 0)
        AS days_since_maintenance,
    coalesce(m.maintenance_count, 0) AS maintenance_count,
    (3 - list_count([m.kva, m.days_since_maintenance, m.maintenance_count]))::INT AS filled_count
FROM asset_master m
