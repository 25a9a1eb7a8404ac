-- Each input's size, null cells and repeated rows.
WITH cells (table_name, cells) AS (
    SELECT 'raw_faults', [*COLUMNS(*)]
    FROM (SELECT typeof(COLUMNS(*)) || COLUMNS(*) FROM (
        SELECT * EXCLUDE (row_no, delivered_on) FROM raw_faults
    ))
    UNION ALL
    SELECT 'raw_assets', [*COLUMNS(*)]
    FROM (SELECT typeof(COLUMNS(*)) || COLUMNS(*) FROM (
        SELECT * EXCLUDE (row_no) FROM raw_assets
    ))
    UNION ALL
    SELECT 'model_scores', [*COLUMNS(*)]
    FROM (SELECT typeof(COLUMNS(*)) || COLUMNS(*) FROM model_scores)
    UNION ALL
    SELECT 'outside_pof', [*COLUMNS(*)]
    FROM (SELECT typeof(COLUMNS(*)) || COLUMNS(*) FROM outside_pof)
    UNION ALL
    SELECT 'outside_cof', [*COLUMNS(*)]
    FROM (SELECT typeof(COLUMNS(*)) || COLUMNS(*) FROM outside_cof)
    UNION ALL
    SELECT 'static_scores', [*COLUMNS(*)]
    FROM (SELECT typeof(COLUMNS(*)) || COLUMNS(*) FROM static_scores)
), nulled AS (
    SELECT table_name, [if(c IN ('DOUBLEnan', 'DOUBLE-nan'), NULL, c) FOR c IN cells] AS cells FROM cells
), widths (table_name, column_count) AS (
    VALUES ('raw_faults', 27), ('raw_assets', 25), ('model_scores', 9),
        ('outside_pof', 3), ('outside_cof', 5), ('static_scores', 3)
)
SELECT
    table_name, count(cells) AS row_count, column_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    100 * null_cells / nullif(row_count * column_count, 0) AS null_pct,
    row_count - count(DISTINCT cells) AS duplicate_rows
FROM widths
LEFT JOIN nulled USING (table_name)
GROUP BY table_name, column_count
