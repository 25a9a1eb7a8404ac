-- How many clean rows have each maintenance and nameplate attribute.
-- Uses: clean_rows
WITH scoped AS (
    SELECT 'all' AS scope, * REPLACE ('ALL' AS asset_type) FROM clean_rows
    UNION ALL
    SELECT 'type', * FROM clean_rows WHERE asset_type IS NOT NULL
), counted AS (
    SELECT
        origin, scope, asset_type, count() AS row_count,
        count(COLUMNS('maintenance_|^brand$|^kva$|^voltage_text$')),
        count() FILTER (scoped.maintenance_count > 0) AS maintained
    FROM scoped
    GROUP BY origin, scope, asset_type
)
SELECT
    origin, scope, asset_type, attribute, row_count, present,
    100 * present / row_count AS present_pct
FROM counted
UNPIVOT (present FOR attribute IN (* EXCLUDE (origin, scope, asset_type, row_count)))
