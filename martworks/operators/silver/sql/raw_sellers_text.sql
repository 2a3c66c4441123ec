-- Raw sellers with null tokens mapped to null.
SELECT CASE WHEN seller_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE seller_id END AS seller_id,
       CASE WHEN seller_zip_code_prefix IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE seller_zip_code_prefix END AS seller_zip_code_prefix,
       CASE WHEN seller_city IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE seller_city END AS seller_city,
       CASE WHEN seller_state IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE seller_state END AS seller_state,
       source_file_name,
       source_line
FROM raw_sellers
