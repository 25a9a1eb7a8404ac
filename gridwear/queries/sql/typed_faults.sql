-- Every fault, typed and with its duration in minutes.
-- Uses: parsed_rows
WITH faults AS (FROM parsed_rows WHERE origin = 'faults')
SELECT
    row_no, asset_id, asset_type, installed_at, started_at, ended_at,
    duration_raw / (
        SELECT if(median(duration_raw) > 10000, 60000, 1) FROM faults WHERE asset_id IS NOT NULL
    ) AS outage_minutes,
    cause, latitude, longitude, city, district, neighborhood, customers,
    urban_mv, urban_lv, suburban_mv, suburban_lv, rural_mv, rural_lv,
    maintenance_count, first_maintenance_at, last_maintenance_at, last_maintenance_type,
    brand, kva, voltage_text, voltage_class, delivered_on
FROM faults
