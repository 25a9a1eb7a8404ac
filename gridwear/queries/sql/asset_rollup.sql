-- One record per asset and input.
-- Uses: clean_rows
WITH counted AS (
    SELECT
        *,
        count(asset_type) OVER (PARTITION BY origin, asset_id, asset_type) AS asset_type_rows,
        count(last_maintenance_type) OVER (PARTITION BY origin, asset_id, last_maintenance_type)
            AS last_maintenance_type_rows,
        count(brand) OVER (PARTITION BY origin, asset_id, brand) AS brand_rows,
        count(voltage_text) OVER (PARTITION BY origin, asset_id, voltage_text)
            AS voltage_text_rows,
        count(voltage_class) OVER (PARTITION BY origin, asset_id, voltage_class)
            AS voltage_class_rows,
        count(work_order_types) OVER (PARTITION BY origin, asset_id, work_order_types)
            AS work_order_types_rows
    FROM clean_rows
)
SELECT
    origin,
    asset_id,
    first(asset_type ORDER BY asset_type_rows DESC, asset_type) AS asset_type,
    min(installed_at) AS installed_at,
    count(started_at) AS fault_count,
    min(started_at) AS first_fault_at,
    max(started_at) AS last_fault_at,
    arg_min(COLUMNS(['latitude', 'longitude', 'city', 'district', 'neighborhood']), row_no),
    max(COLUMNS('^customers$|_[lm]v$|^maintenance_count$')),
    min(first_maintenance_at) AS first_maintenance_at,
    max(last_maintenance_at) AS last_maintenance_at,
    first(last_maintenance_type ORDER BY last_maintenance_type_rows DESC, last_maintenance_type)
        AS last_maintenance_type,
    first(brand ORDER BY brand_rows DESC, brand) AS brand,
    max(kva) AS kva,
    first(voltage_text ORDER BY voltage_text_rows DESC, voltage_text) AS voltage_text,
    first(voltage_class ORDER BY voltage_class_rows DESC, voltage_class) AS voltage_class,
    first(work_order_types ORDER BY work_order_types_rows DESC, work_order_types) AS work_order_types,
    max(days_since_maintenance) AS days_since_maintenance
FROM counted
GROUP BY origin, asset_id
