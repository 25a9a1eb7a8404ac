-- Every report with its status, durations taken as milliseconds.
-- Uses: parsed_rows
SELECT
    row_no,
    CASE
        WHEN asset_id IS NULL THEN 'missing_id'
        WHEN installed_at IS NULL OR started_at IS NULL OR ended_at IS NULL
            OR outage_minutes IS NULL THEN 'incomplete'
        WHEN ended_at < started_at OR started_at < installed_at
            OR round(abs(date_diff('second', started_at, ended_at) / 60 - outage_minutes), 8) > 5
            THEN 'temporal'
        WHEN outage_minutes <= 0 THEN 'non_positive'
        ELSE 'accepted'
    END AS status,
    asset_id, asset_type, started_at, ended_at, outage_minutes, cause, customers
FROM (SELECT *, duration_raw / 60000 AS outage_minutes FROM parsed_rows WHERE origin = 'faults')
