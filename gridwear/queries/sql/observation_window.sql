-- The period that the clean log covers.
-- Uses: clean_fault_events
SELECT
    min(started_at) AS first_start,
    max(started_at) AS last_start,
    last_start::DATE AS as_of,
    floor(date_diff('second', first_start, last_start) / 86400)::BIGINT AS span_days,
    span_days / 365.25 AS span_years,
    coalesce(span_years >= 2, false) AS span_ok,
    as_of - 365 AS training_cutoff,
    coalesce(training_cutoff >= first_start + INTERVAL 731 DAY, false) AS training_ok
FROM clean_fault_events
