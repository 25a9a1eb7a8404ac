-- The three outside lists as asset ids and scores.
WITH lists (score_kind, id_column, score_column, id, number) AS (
    SELECT 'pof', 'cbs_id', 'ariza_olasiligi', cbs_id, ariza_olasiligi FROM outside_pof
    UNION ALL
    SELECT 'cof', 'ekipman_id', 'cof_skoru', ekipman_id, cof_skoru FROM outside_cof
    UNION ALL
    SELECT 'static', 'varlik_no', 'egilim', varlik_no, egilim FROM static_scores
)
SELECT
    score_kind, id_column, score_column,
    lower(regexp_replace(id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS asset_id,
    if(isfinite(number), number, NULL) AS score
FROM lists
WHERE asset_id <> ''
