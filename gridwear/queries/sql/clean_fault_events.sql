-- The faults that no rule rejects.
-- Uses: fault_outcomes
SELECT row_no, asset_id, asset_type, installed_at, started_at, ended_at, outage_minutes, cause
FROM fault_outcomes
WHERE outcome = 'kept'
