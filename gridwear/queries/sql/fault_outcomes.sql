-- Every typed fault with the first rule that rejects it.
-- Uses: typed_faults
WITH checked AS (
    SELECT
        *,
        CASE
            WHEN asset_id IS NULL THEN 'missing_id'
            WHEN installed_at IS NULL OR started_at IS NULL OR ended_at IS NULL
                OR outage_minutes IS NULL THEN 'incomplete'
            WHEN ended_at < started_at OR started_at < installed_at
                OR round(abs(date_diff('second', started_at, ended_at) / 60 - outage_minutes), 8) > 5
                THEN 'temporal'
            WHEN outage_minutes <= 0 THEN 'non_positive'
        END AS rejected_by,
        if(rejected_by IS NULL, ln(1 + outage_minutes), NULL) AS x
    FROM typed_faults
), centred AS (
    SELECT *, median(x) OVER () AS log_median FROM checked
), limited AS (
    SELECT
        *,
        log_median + 6 * 1.4826 * coalesce(nullif(median(abs(x - log_median)) OVER (), 0), 1e-6)
            AS log_limit
    FROM centred
)
SELECT *, coalesce(rejected_by, if(x > log_limit, 'outlier', 'kept')) AS outcome FROM limited
