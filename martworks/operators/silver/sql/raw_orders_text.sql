-- Raw orders with null tokens mapped to null.
SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_id END AS order_id,
       CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE customer_id END AS customer_id,
       CASE WHEN order_status IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_status END AS order_status,
       CASE WHEN order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_purchase_timestamp END AS order_purchase_timestamp,
       CASE WHEN order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_approved_at END AS order_approved_at,
       CASE WHEN order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_delivered_carrier_date END AS order_delivered_carrier_date,
       CASE WHEN order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_delivered_customer_date END AS order_delivered_customer_date,
       CASE WHEN order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_estimated_delivery_date END AS order_estimated_delivery_date,
       source_file_name,
       source_line
FROM raw_orders
