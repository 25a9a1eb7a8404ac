-- Outside scores classed by the four-by-four matrix.
-- Uses: outside_pairs
SELECT
    asset_id, pof, cof,
    ['Low', 'Medium', 'High', 'Very High'][p] AS pof_band,
    ['Low', 'Medium', 'High', 'Critical'][c] AS cof_band,
    [['Low', 'Low', 'Medium', 'Medium'],
     ['Low', 'Medium', 'High', 'High'],
     ['Medium', 'High', 'High', 'Critical'],
     ['Medium', 'High', 'Critical', 'Critical']][p][c] AS matrix_class
FROM (
    SELECT
        *,
        1 + (pof > 0.25)::INT + (pof > 0.5)::INT + (pof > 0.75)::INT AS p,
        1 + (cof > 1)::INT + (cof > 2)::INT + (cof > 3)::INT AS c
    FROM outside_pairs
)
