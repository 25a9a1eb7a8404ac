-- The lines of all register extracts in one typed schema.
-- Uses: extract_records
WITH raw AS (
    SELECT
        file_id, line_no, status,
        fields[coalesce(list_position(names, 'cbs_id'), list_position(names, 'ID'))] AS asset_id,
        fields[list_position(names, 'Şebeke Unsuru')] AS asset_type,
        fields[list_position(names, 'Sebekeye_Baglanma_Tarihi')] AS installed_at,
        fields[list_position(names, 'Bakım Sayısı')] AS maintenance_count,
        fields[list_position(names, 'İlk Bakım İş Emri Tarihi')] AS first_maintenance_at,
        fields[list_position(names, 'Son Bakım İş Emri Tarihi')] AS last_maintenance_at,
        fields[list_position(names, 'Son Bakım İş Emri Tipi')] AS last_maintenance_type,
        fields[list_position(names, 'Geçmiş İş Emri Tipleri')] AS work_order_types,
        fields[list_position(names, 'Son Bakımdan İtibaren Geçen Gün Sayısı')]
            AS days_since_maintenance,
        fields[list_position(names, 'MARKA')] AS brand,
        fields[list_position(names, 'kVA_Rating')] AS kva,
        fields[list_position(names, 'component_voltage')] AS voltage_text,
        fields[list_position(names, 'voltage_level')] AS voltage_class
    FROM extract_records
    WHERE extract_kind = 'register'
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
    file_id, line_no, status, asset_id, asset_type, installed_at, maintenance_count,
    first_maintenance_at, last_maintenance_at, last_maintenance_type, brand, kva, voltage_text,
    voltage_class, work_order_types, days_since_maintenance
FROM typed
