-- Ten checks on the parsed register.
-- Uses: parsed_rows
WITH register AS (
    FROM parsed_rows WHERE origin = 'register'
), results (check_name, column_name, null_count, violations) AS (
    SELECT 'not_null', 'asset_id', count() - count(asset_id),
        count() - count(asset_id) FROM register
    UNION ALL
    SELECT 'not_null', 'asset_type', count() - count(asset_type),
        count() - count(asset_type) FROM register
    UNION ALL
    SELECT 'not_null', 'installed_at', count() - count(installed_at),
        count() - count(installed_at) FROM register
    UNION ALL
    SELECT 'unique', 'asset_id', count() - count(asset_id),
        count() - count(DISTINCT [asset_id]) FROM register
    UNION ALL
    SELECT 'date_range', 'installed_at', count() - count(installed_at),
        count() FILTER (installed_at NOT BETWEEN '1950-01-01' AND '2025-12-01') FROM register
    UNION ALL
    SELECT 'numeric_range', 'latitude', count() - count(latitude),
        count() FILTER (abs(latitude) > 90) FROM register
    UNION ALL
    SELECT 'numeric_range', 'customers', count() - count(customers),
        count() FILTER (customers < 0) FROM register
    UNION ALL
    SELECT 'numeric_range', 'maintenance_count', count() - count(maintenance_count),
        count() FILTER (maintenance_count < 0) FROM register
    UNION ALL
    SELECT 'numeric_range', 'days_since_maintenance', count() - count(days_since_maintenance),
        count() FILTER (days_since_maintenance < 0) FROM register
    UNION ALL
    SELECT 'domain', 'voltage_class', count() - count(voltage_class),
        count() FILTER (voltage_class NOT IN ('AG', 'OG', 'YG')) FROM register
), offenders AS (
    SELECT DISTINCT voltage_class FROM register WHERE voltage_class NOT IN ('AG', 'OG', 'YG')
    ORDER BY voltage_class LIMIT 10
)
SELECT
    check_name, column_name, violations, null_count, violations = 0 AS passed,
    if(check_name = 'domain',
        (SELECT string_agg(voltage_class, '|' ORDER BY voltage_class) FROM offenders), NULL
    ) AS examples
FROM results
