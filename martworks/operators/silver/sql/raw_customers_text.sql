-- Raw customers with null tokens mapped to null.
SELECT CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_id END AS customer_id,
       CASE WHEN customer_unique_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_unique_id END AS customer_unique_id,
       CASE WHEN customer_zip_code_prefix IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_zip_code_prefix END AS customer_zip_code_prefix,
       CASE WHEN customer_city IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_city END AS customer_city,
       CASE WHEN customer_state IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_state END AS customer_state,
       source_file_name,
       source_line
FROM raw_customers
