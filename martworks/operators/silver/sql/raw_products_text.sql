-- Raw products with null tokens mapped to null.
SELECT CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_id END AS product_id,
       CASE WHEN product_category_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_category_name END AS product_category_name,
       CASE WHEN product_name_lenght IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_name_lenght END AS product_name_lenght,
       CASE WHEN product_description_lenght IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_description_lenght END AS product_description_lenght,
       CASE WHEN product_photos_qty IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_photos_qty END AS product_photos_qty,
       CASE WHEN product_weight_g IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_weight_g END AS product_weight_g,
       CASE WHEN product_length_cm IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_length_cm END AS product_length_cm,
       CASE WHEN product_height_cm IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_height_cm END AS product_height_cm,
       CASE WHEN product_width_cm IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_width_cm END AS product_width_cm,
       source_file_name,
       source_line
FROM raw_products
