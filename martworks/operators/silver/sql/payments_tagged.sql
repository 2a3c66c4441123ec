-- Payments: rows equal in all business columns collapsed, numbers parsed, type normalised, tagged.
SELECT *,
       CASE WHEN order_id IS NULL THEN 'DQ-PAY-001'
            WHEN payment_value < 0 THEN 'DQ-PAY-002'
            WHEN payment_installments < 1 THEN 'DQ-PAY-003'
            WHEN payment_type IS NULL OR payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined') THEN 'DQ-PAY-004'
       END AS dq_rule_id,
       CASE WHEN order_id IS NULL THEN 'order_id must not be null'
            WHEN payment_value < 0 THEN 'payment_value must be >= 0'
            WHEN payment_installments < 1 THEN 'payment_installments must be >= 1'
            WHEN payment_type IS NULL OR payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined') THEN 'payment_type must be a known value'
       END AS dq_failure_reason
FROM (
    SELECT order_id,
           CASE WHEN regexp_full_match(payment_sequential, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(payment_sequential AS DOUBLE)) AND TRY_CAST(payment_sequential AS DOUBLE) = round(TRY_CAST(payment_sequential AS DOUBLE)) THEN TRY_CAST(TRY_CAST(payment_sequential AS DOUBLE) AS BIGINT) END AS payment_sequential,
           payment_type,
           CASE WHEN regexp_full_match(payment_installments, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(payment_installments AS DOUBLE)) AND TRY_CAST(payment_installments AS DOUBLE) = round(TRY_CAST(payment_installments AS DOUBLE)) THEN TRY_CAST(TRY_CAST(payment_installments AS DOUBLE) AS BIGINT) END AS payment_installments,
           CASE WHEN regexp_full_match(payment_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(payment_value AS DOUBLE)) THEN TRY_CAST(payment_value AS DOUBLE) END AS payment_value,
           source_file_name,
           source_line
    FROM (
        SELECT order_id,
               regexp_replace(payment_sequential, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS payment_sequential,
               lower(regexp_replace(payment_type, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS payment_type,
               regexp_replace(payment_installments, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS payment_installments,
               regexp_replace(payment_value, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS payment_value,
               source_file_name,
               source_line
        FROM raw_payments_text
        QUALIFY row_number() OVER (
            PARTITION BY order_id, payment_sequential, payment_type, payment_installments, payment_value
            ORDER BY source_file_name, source_line) = 1
    )
)
