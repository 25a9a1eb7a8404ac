-- At every fault, the asset's faults in the year up to it.
-- Uses: clean_fault_events
WITH counted AS (
    SELECT
        *,
        count() OVER (
            PARTITION BY asset_id ORDER BY epoch(started_at) RANGE 365 * 86400 - 1 PRECEDING
        ) AS n
    FROM clean_fault_events
)
SELECT
    row_no, asset_id, started_at, n AS faults_in_year,
    round(list_sum([exp(k * ln(1.5) - 1.5 - lgamma(k + 1)) FOR k IN range(n, n + 40)]), 9)
        AS p_value,
    n >= 4 AND p_value < 0.05 AS is_chronic,
    CASE WHEN n >= 6 THEN 'KRİTİK' WHEN n >= 4 THEN 'YÜKSEK' WHEN n = 3 THEN 'ORTA' ELSE 'DÜŞÜK' END
        AS tier
FROM counted
