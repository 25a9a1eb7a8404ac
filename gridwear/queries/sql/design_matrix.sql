-- Every modelled asset's features as plain and standardised numbers.
-- Uses: survival_base, feature_table, fault_trend
WITH assets AS (
    FROM feature_table JOIN fault_trend USING (asset_id) SEMI JOIN survival_base USING (asset_id)
), numbers AS (
    FROM (
        SELECT asset_id, COLUMNS([
            'voltage_kv', 'kva', 'maintenance_count', 'stress', 'age_days', 'has_failed',
            'fault_count', 'faults_365d', 'decayed_index', 'days_since_fault', 'log_customers',
            'latitude', 'longitude', 'fault_trend'
        ])::DOUBLE
        FROM assets
    ) UNPIVOT INCLUDE NULLS (v FOR source IN (* EXCLUDE (asset_id)))
), texts AS (
    SELECT
        asset_id, source,
        if(50 * count() OVER (PARTITION BY source, v) < count() OVER (PARTITION BY source),
            'Other', v) AS held
    FROM (SELECT asset_id, asset_type, city, district, neighborhood, chronic_level FROM assets)
    UNPIVOT (v FOR source IN (* EXCLUDE (asset_id)))
), levels AS (
    SELECT source, unnest(list_sort(list(DISTINCT held))[2:]) AS held FROM texts GROUP BY source
), cells AS (
    SELECT asset_id, source, source AS feature, if(isfinite(v), least(greatest(v, -1e9), 1e9), 0) AS x
    FROM numbers
    UNION ALL
    SELECT asset_id, source, source || '=' || held, (t.held IS NOT NULL)::DOUBLE
    FROM (SELECT asset_id, unnest((SELECT list(levels) FROM levels), recursive := true) FROM assets)
    LEFT JOIN texts t USING (asset_id, source, held)
)
SELECT
    asset_id, feature,
    source IN ('voltage_kv', 'kva', 'maintenance_count', 'stress',
        'asset_type', 'city', 'district', 'neighborhood') AS is_safe,
    x, (x - avg(x) OVER f) / stddev_pop(x) OVER f AS z
FROM cells
WINDOW f AS (PARTITION BY feature)
QUALIFY min(x) OVER f < max(x) OVER f
