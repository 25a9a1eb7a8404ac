-- Each file's normalised header, and whether it is accepted.
-- Uses: extract_headers
SELECT
    file_id, extract_kind, len(names)::INT AS column_count,
    coalesce(array_to_string([regexp_replace(n, '[\s\v\x85\pZ]+', '_', 'g') FOR n IN names], '|'), '')
        AS normalized_headers,
    coalesce(array_to_string(missing, '|'), '') AS missing_required,
    len(missing) = 0 AS accepted, data_lines
FROM extract_headers
JOIN (SELECT file_id, count() - 1 AS data_lines FROM extract_lines GROUP BY file_id) USING (file_id)
