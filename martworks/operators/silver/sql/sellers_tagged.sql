-- Sellers: first row per raw seller_id in file order, location normalised, tagged.
SELECT *,
       CASE WHEN seller_id IS NULL THEN 'DQ-SEL-001'
       END AS dq_rule_id,
       CASE WHEN seller_id IS NULL THEN 'seller_id must not be null'
       END AS dq_failure_reason
FROM (
    SELECT seller_id,
           lpad(seller_zip_code_prefix, CAST(greatest(length(seller_zip_code_prefix), 5) AS INTEGER), '0') AS seller_zip_code_prefix,
           lower(regexp_replace(seller_city, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS seller_city,
           upper(regexp_replace(seller_state, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS seller_state,
           source_file_name,
           source_line
    FROM raw_sellers_text
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY source_file_name, source_line) = 1
)
