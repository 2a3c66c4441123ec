-- Raw payments with null tokens mapped to null.
SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_id END AS order_id,
       CASE WHEN payment_sequential IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE payment_sequential END AS payment_sequential,
       CASE WHEN payment_type IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE payment_type END AS payment_type,
       CASE WHEN payment_installments IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE payment_installments END AS payment_installments,
       CASE WHEN payment_value IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE payment_value END AS payment_value,
       source_file_name,
       source_line
FROM raw_payments
