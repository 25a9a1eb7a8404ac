-- Every delivered line with its unquoted fields; null if it is not valid CSV.
WITH unmarked AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
    FROM extract_lines
), split AS (
    SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1) AS quoted
    FROM unmarked
)
SELECT
    file_id, line_no, extract_kind, is_header,
    if(text <> '' AND array_to_string(quoted, ',') = text,
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN quoted], NULL) AS fields
FROM split
