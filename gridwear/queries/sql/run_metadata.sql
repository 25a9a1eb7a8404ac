-- The log's date range as parameter and value rows.
-- Uses: observation_window
SELECT
    unnest(['DATA_START_DATE', 'DATA_END_DATE', 'DATA_SPAN_DAYS', 'DATA_SPAN_YEARS']) AS parameter,
    unnest([first_start::DATE::TEXT, as_of::TEXT, span_days::TEXT, printf('%.2f', span_years)])
        AS value
FROM observation_window
