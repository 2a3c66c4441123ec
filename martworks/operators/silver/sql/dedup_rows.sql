-- Raw payments with null tokens mapped, rows equal in every business column collapsed to the earliest arrival.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, source_file_name, source_line
FROM raw_payments_text
QUALIFY row_number() OVER (
    PARTITION BY order_id, payment_sequential, payment_type, payment_installments, payment_value
    ORDER BY source_file_name, source_line) = 1
