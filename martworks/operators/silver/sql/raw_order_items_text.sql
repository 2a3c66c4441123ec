-- Raw order_items with null tokens mapped to null.
SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_id END AS order_id,
       CASE WHEN order_item_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_item_id END AS order_item_id,
       CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE product_id END AS product_id,
       CASE WHEN seller_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE seller_id END AS seller_id,
       CASE WHEN shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE shipping_limit_date END AS shipping_limit_date,
       CASE WHEN price IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE price END AS price,
       CASE WHEN freight_value IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE freight_value END AS freight_value,
       source_file_name,
       source_line
FROM raw_order_items
