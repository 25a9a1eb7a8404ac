-- The rows that each cleaning rule removes.
-- Uses: fault_outcomes
WITH outcomes AS (
    SELECT 'faults' AS origin, outcome, 1 AS n FROM fault_outcomes
    UNION ALL
    SELECT
        origin,
        CASE WHEN asset_id IS NULL THEN 'missing_id' WHEN installed_at IS NULL THEN 'incomplete'
            ELSE 'kept' END,
        1
    FROM parsed_rows
    WHERE origin = 'register'
    UNION ALL
    SELECT 'faults',
        unnest(['missing_id', 'incomplete', 'temporal', 'non_positive', 'outlier', 'kept']), 0
    UNION ALL
    SELECT 'register', unnest(['missing_id', 'incomplete', 'kept']), 0
)
SELECT
    origin, outcome, sum(n)::BIGINT AS row_count,
    100 * sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY origin), 0) AS row_pct
FROM outcomes
GROUP BY origin, outcome
