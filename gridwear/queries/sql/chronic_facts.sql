-- Each asset's fault rate, chronic level, outlook and main cause.
-- Uses: asset_faults
WITH recent AS (
    SELECT asset_id, midnight, count() FILTER (started_at >= midnight - INTERVAL 365 DAY) AS n
    FROM asset_faults
    GROUP BY ALL
), causes AS (
    SELECT asset_id, cause
    FROM asset_faults
    WHERE cause <> 'UNKNOWN'
    GROUP BY asset_id, cause
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY count() DESC, cause) = 1
)
SELECT
    asset_id, asset_type, installed_at, first_fault_at, last_fault_at, fault_count,
    if(midnight < installed_at + INTERVAL 1 DAY, 1,
        floor(date_diff('second', installed_at, midnight) / 86400)::BIGINT) AS exposure_days,
    fault_count * 365.25 / exposure_days AS annual_rate,
    n AS faults_365d,
    ['NORMAL', 'IZLEME', 'ORTA', 'YUKSEK', 'KRITIK'][least(n, 4) + 1] AS chronic_level,
    (n >= 4)::INT AS flag_critical, (n >= 3)::INT AS flag_high,
    (n >= 2)::INT AS flag_medium, (n >= 1)::INT AS flag_watch,
    1 - exp(-n) * (1 + n + n ^ 2 / 2 + n ^ 3 / 6) AS p_critical,
    1 - exp(-nullif(n, 0)) AS p_any,
    coalesce(cause, 'No Faults') AS dominant_cause
FROM asset_master
JOIN recent USING (asset_id)
LEFT JOIN causes USING (asset_id)
