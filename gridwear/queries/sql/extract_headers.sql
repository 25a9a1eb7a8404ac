-- Each file's trimmed header names, and the required ones that it lacks.
-- Uses: extract_fields
SELECT
    file_id, extract_kind,
    coalesce([regexp_replace(f, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR f IN fields], [])
        AS names,
    list_filter(
        ['cbs_id', 'Şebeke Unsuru', 'Sebekeye_Baglanma_Tarihi']
            || if(extract_kind = 'faults',
                ['started at', 'ended at', 'duration time', 'cause code'], []),
        lambda wanted: wanted NOT IN names
            AND NOT (wanted = 'cbs_id' AND extract_kind = 'register' AND 'ID' IN names)
    ) AS missing
FROM extract_fields
WHERE is_header
