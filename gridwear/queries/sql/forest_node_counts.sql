-- What a table forest_nodes should state of the fleet, found by walking every asset down each tree.
-- Uses: design_matrix, survival_base
WITH RECURSIVE reached AS (
    SELECT tree_no, path, asset_id FROM forest_nodes, survival_base WHERE path = 'T'
    UNION ALL
    SELECT tree_no, path || if(x <= threshold, 'L', 'R'), asset_id
    FROM reached
    JOIN forest_nodes USING (tree_no, path)
    JOIN design_matrix USING (asset_id, feature)
), days AS (
    SELECT
        tree_no, path, duration_days,
        sum(event)::DOUBLE AS d,
        sum(if(x <= threshold, event, 0))::DOUBLE AS d_left,
        (sum(count()) OVER later)::DOUBLE AS y,
        (sum(count() FILTER (x <= threshold)) OVER later)::DOUBLE AS y_left
    FROM reached
    JOIN forest_nodes USING (tree_no, path)
    JOIN survival_base USING (asset_id)
    LEFT JOIN design_matrix USING (asset_id, feature)
    GROUP BY tree_no, path, duration_days
    WINDOW later AS (PARTITION BY tree_no, path ORDER BY duration_days DESC)
)
SELECT
    tree_no, path,
    max(y)::BIGINT AS fleet_assets,
    CASE WHEN max(y_left) > 0 THEN sum(d_left - y_left * d / y) ** 2
        / sum(y_left * (y - y_left) * d * (y - d) / (y * y * greatest(y - 1, 1)))
    END AS fleet_logrank,
    CASE WHEN max(y_left) = 0 THEN 1 - product(if(duration_days <= 1800, 1 - d / y, 1))
    END AS pof_60m
FROM days
GROUP BY tree_no, path
