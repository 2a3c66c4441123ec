-- Raw category_translation with null tokens mapped to null.
SELECT CASE WHEN product_category_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_category_name END AS product_category_name,
       CASE WHEN product_category_name_english IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_category_name_english END AS product_category_name_english,
       source_file_name,
       source_line
FROM raw_category_translation
