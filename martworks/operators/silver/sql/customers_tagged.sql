-- Customers after row deduplication and normalising, tagged with the first failed rule.
SELECT *,
       CASE WHEN customer_id IS NULL THEN 'DQ-CUST-001'
            WHEN customer_unique_id IS NULL THEN 'DQ-CUST-002'
            WHEN customer_state IS NOT NULL AND customer_state NOT IN ('AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA', 'PB', 'PR', 'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO') THEN 'DQ-CUST-003'
       END AS dq_rule_id,
       CASE WHEN customer_id IS NULL THEN 'customer_id must not be null'
            WHEN customer_unique_id IS NULL THEN 'customer_unique_id must not be null'
            WHEN customer_state IS NOT NULL AND customer_state NOT IN ('AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA', 'PB', 'PR', 'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO') THEN 'customer_state must be a valid Brazilian state code'
       END AS dq_failure_reason
FROM (
    SELECT customer_id,
           customer_unique_id,
           lpad(customer_zip_code_prefix, CAST(greatest(length(customer_zip_code_prefix), 5) AS INTEGER), '0') AS customer_zip_code_prefix,
           lower(regexp_replace(customer_city, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS customer_city,
           upper(regexp_replace(customer_state, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS customer_state,
           source_file_name,
           source_line
    FROM raw_customers_text
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
        ORDER BY source_file_name, source_line) = 1
)
