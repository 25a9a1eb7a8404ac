-- Every data line with its status, its file's header and, if loaded, its fields.
-- Uses: extract_headers
SELECT
    file_id, line_no, h.extract_kind, names,
    CASE WHEN len(missing) > 0 THEN 'file_rejected' WHEN len(l.fields) = len(names) THEN 'loaded'
        ELSE 'malformed' END AS status,
    if(status = 'loaded', [nullif(f, '') FOR f IN l.fields], NULL) AS fields
FROM extract_fields l
JOIN extract_headers h USING (file_id)
WHERE NOT is_header
