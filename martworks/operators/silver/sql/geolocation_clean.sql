-- Geolocation: every row normalised, then the first row in file order per normalised ZIP.
SELECT *
FROM (
    SELECT lpad(geolocation_zip_code_prefix, CAST(greatest(length(geolocation_zip_code_prefix), 5) AS INTEGER), '0') AS geolocation_zip_code_prefix,
           CASE WHEN regexp_full_match(geolocation_lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(geolocation_lat AS DOUBLE)) THEN TRY_CAST(geolocation_lat AS DOUBLE) END AS geolocation_lat,
           CASE WHEN regexp_full_match(geolocation_lng, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(geolocation_lng AS DOUBLE)) THEN TRY_CAST(geolocation_lng AS DOUBLE) END AS geolocation_lng,
           geolocation_city,
           geolocation_state,
           source_file_name,
           source_line
    FROM (
        SELECT geolocation_zip_code_prefix,
               regexp_replace(geolocation_lat, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS geolocation_lat,
               regexp_replace(geolocation_lng, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS geolocation_lng,
               lower(regexp_replace(geolocation_city, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS geolocation_city,
               upper(regexp_replace(geolocation_state, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS geolocation_state,
               source_file_name,
               source_line
        FROM raw_geolocation_text
    )
)
QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY source_file_name, source_line) = 1
