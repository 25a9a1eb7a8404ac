-- The rows of both raw inputs with ids, types, dates and numbers read.
WITH raw AS (
    SELECT 'faults' AS origin, * FROM raw_faults
    UNION ALL BY NAME
    SELECT 'register' AS origin, * FROM raw_assets
), trimmed AS (
    SELECT
        COLUMNS(lambda c: NOT regexp_matches(c, '^asset_|_at$|_raw$|_count$|^kva$|^days_')),
        regexp_replace(COLUMNS('^asset_|_at$|_raw$|_count$|^kva$|^days_'),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM raw
), typed AS (
    SELECT
        COLUMNS(lambda c: NOT regexp_matches(c, '^asset_|_at$|_raw$|_count$|^kva$|^days_')),
        nullif(lower(asset_id), '') AS asset_id,
        nullif(regexp_replace(replace(replace(asset_type, ' Arızaları', ''), ' Ariza', ''),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS asset_type,
        try_strptime(
            regexp_extract(COLUMNS('_at$'),
                '^(\d\d?[./-]\d\d?[./-]\d{4}|\d{4}-\d\d?-\d\d?)( \d\d?:\d\d?(:\d\d?)?)?$'),
            ['%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S',
             '%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S',
             '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S',
             '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']),
        TRY_CAST(regexp_extract(COLUMNS('_raw$|_count$|^kva$|^days_'),
            '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
    FROM trimmed
)
SELECT
    COLUMNS(lambda c: NOT regexp_matches(c, 'itude$|_[lm]v$|_raw$|_count$|^kva$|^days_')),
    list_filter([COLUMNS('itude$|_[lm]v$|_raw$|_count$|^kva$|^days_')], lambda v: isfinite(v))[1]
FROM typed
