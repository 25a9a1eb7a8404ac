-- The distribution of every numeric feature.
-- Uses: feature_table
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (
        asset_id, asset_type, installed_at, last_fault_at, city, district, neighborhood, chronic_level
    ))::DOUBLE
    FROM feature_table
), lists AS (
    SELECT coalesce(list(COLUMNS(*)), []) FROM numbers
)
SELECT
    feature, list_count(v) AS value_count, len(v) - value_count AS null_count,
    list_min(v) AS min_value, list_avg(v) AS mean_value, list_median(v) AS median_value,
    list_max(v) AS max_value, value_count >= 2 AND min_value = max_value AS is_constant,
    value_count = 0 AS all_null
FROM lists
UNPIVOT (v FOR feature IN (*))
