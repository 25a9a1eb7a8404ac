-- Each asset's voltage text, read loosely and strictly.
-- Uses: asset_master
SELECT
    asset_id, kva, voltage_text,
    TRY_CAST(regexp_extract(voltage_text, '\d+(\.\d+)?') AS DOUBLE) AS voltage_kv,
    TRY_CAST(regexp_extract(replace(voltage_text, 'kV', ''),
        '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
    ) AS DOUBLE) AS strict_kv
FROM asset_master
