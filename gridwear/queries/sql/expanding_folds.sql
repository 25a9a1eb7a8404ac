-- The assets, oldest first, in three consecutive test blocks.
-- Uses: point_in_time_snapshot
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY installed_at, asset_id) AS row_rank, count() OVER () AS n
    FROM point_in_time_snapshot
    WHERE cutoff = (SELECT training_cutoff FROM observation_window)
)
SELECT
    asset_id, installed_at, label, row_rank,
    CASE WHEN row_rank > n - n // 4 THEN 3 WHEN row_rank > n - 2 * (n // 4) THEN 2
        WHEN row_rank > n - 3 * (n // 4) THEN 1 END AS test_fold,
    n - (4 - test_fold) * (n // 4) AS train_rows
FROM ranked
