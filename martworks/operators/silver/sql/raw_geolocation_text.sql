-- Raw geolocation with null tokens mapped to null.
SELECT CASE WHEN geolocation_zip_code_prefix IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE geolocation_zip_code_prefix END AS geolocation_zip_code_prefix,
       CASE WHEN geolocation_lat IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE geolocation_lat END AS geolocation_lat,
       CASE WHEN geolocation_lng IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE geolocation_lng END AS geolocation_lng,
       CASE WHEN geolocation_city IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE geolocation_city END AS geolocation_city,
       CASE WHEN geolocation_state IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE geolocation_state END AS geolocation_state,
       source_file_name,
       source_line
FROM raw_geolocation
