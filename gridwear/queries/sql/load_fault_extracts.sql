-- The lines of all fault extracts in one schema.
-- Uses: extract_records
SELECT
    file_id, line_no, status,
    fields[list_position(names, 'cbs_id')] AS asset_id,
    fields[list_position(names, 'Şebeke Unsuru')] AS asset_type,
    fields[list_position(names, 'Sebekeye_Baglanma_Tarihi')] AS installed_at,
    fields[list_position(names, 'started at')] AS started_at,
    fields[list_position(names, 'ended at')] AS ended_at,
    fields[list_position(names, 'duration time')] AS duration_raw,
    fields[list_position(names, 'cause code')] AS cause,
    fields[list_position(names, 'total customer count')] AS customers,
    fields[list_position(names, 'İl')] AS city,
    fields[list_position(names, 'İlçe')] AS district,
    fields[list_position(names, 'MARKA')] AS brand,
    fields[list_position(names, 'component_voltage')] AS voltage_text
FROM extract_records
WHERE extract_kind = 'faults'
