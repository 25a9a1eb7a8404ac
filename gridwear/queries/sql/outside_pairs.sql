-- Every combination of an asset's outside PoF and CoF.
-- Uses: outside_score_intake
SELECT asset_id, p.score AS pof, c.score AS cof
FROM outside_score_intake p
JOIN outside_score_intake c USING (asset_id)
WHERE p.score_kind = 'pof' AND c.score_kind = 'cof'
